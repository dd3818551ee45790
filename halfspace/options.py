"""Training options and their command-line flags."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from halfspace.functions.tokens import INTEGER, NUMBER, TOKEN
from halfspace.solvers import SOLVERS


class OptionError(ValueError):
    """Raised for invalid training options; ``verdict`` holds the error category."""

    def __init__(self, verdict: str, detail: str = ""):
        super().__init__(f"{verdict}: {detail}" if detail else verdict)
        self.verdict = verdict


@dataclass(frozen=True)
class TrainOptions:
    """Training options, validated on construction."""

    solver: int = 0
    cost_c: float = 1.0
    tube_p: float = 0.1
    bias: float = -1.0
    """Value of the regularized bias feature added to every instance; negative to disable it."""
    eps: float | None = None
    """Stopping tolerance; defaults to the solver's ``default_eps``."""
    folds: int | None = None
    class_factors: tuple[tuple[int, float], ...] = ()
    """Class weights as (label, cost factor) pairs; factors for the same label are multiplied."""

    def __post_init__(self) -> None:
        if self.folds is not None:
            _parse_fold_count(str(self.folds))
        if self.eps is not None and not self.eps > 0:
            raise OptionError("eps <= 0")
        if not self.cost_c > 0:
            raise OptionError("C <= 0")
        if not self.tube_p >= 0:
            raise OptionError("p < 0")
        if self.solver not in SOLVERS:
            raise OptionError("unknown solver type")
        if self.eps is None:
            object.__setattr__(self, "eps", SOLVERS[self.solver].default_eps)

    @classmethod
    def parse(cls, text: str | TrainOptions | None) -> TrainOptions:
        """Parse a string such as ``-s 2 -c 4 -w1 3``; repeated flags other than ``-w`` use the last value."""
        if isinstance(text, cls):
            return text
        fields, factors = {}, []
        tokens = iter(re.findall(TOKEN, text or ""))
        for flag in tokens:
            if flag in _FLAGS:
                name, parser = _FLAGS[flag]
                fields[name] = parser(next(tokens, ""))
            elif flag.startswith("-w"):
                factors.append(
                    (_parse_integer(flag[2:]), _parse_number(next(tokens, "")))
                )
            elif flag != "-q":
                raise OptionError("bad option", f"unknown flag {flag!r}")
        return cls(class_factors=tuple(factors), **fields)

    @property
    def regression(self) -> bool:
        return SOLVERS[self.solver].regression

    @property
    def tolerance(self) -> float:
        """The relative gradient or duality gap threshold derived from ``eps``."""
        solver = SOLVERS[self.solver]
        return solver.default_tolerance * (self.eps / solver.default_eps)

    def class_cost(self, label: float) -> float:
        return self.cost_c * math.prod(
            f for class_label, f in self.class_factors if class_label == label
        )

    def require_positive_factors(self) -> None:
        """Reject non-positive class factors, which leave the objective without a meaningful minimum."""
        if any(factor <= 0 for _, factor in self.class_factors):
            raise OptionError("class factor <= 0")


def _parse_integer(token: str) -> int:
    if not re.fullmatch(INTEGER, token) or not -(2**31) <= float(token) < 2**31:
        raise OptionError("bad option", f"{token!r} is not an integer")
    return int(float(token))


def _parse_number(token: str) -> float:
    if not re.fullmatch(NUMBER, token) or not math.isfinite(float(token)):
        raise OptionError("bad option", f"{token!r} is not a number")
    return float(token)


def _parse_fold_count(token: str) -> int:
    folds = _parse_integer(token)
    if folds < 2:
        raise OptionError("bad option", "cross-validation needs at least 2 folds")
    return folds


_FLAGS = {
    "-s": ("solver", _parse_integer),
    "-c": ("cost_c", _parse_number),
    "-p": ("tube_p", _parse_number),
    "-B": ("bias", _parse_number),
    "-e": ("eps", _parse_number),
    "-v": ("folds", _parse_fold_count),
}
