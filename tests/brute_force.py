"""Single-machine reference implementations for verifying training, independent of the library."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow.parquet as pq

_NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")

Entries = Sequence[tuple[int, float]]


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def parse_line(text: str | None) -> tuple[float, Entries] | None:
    """Parse a line into its label and sparse entries, or return None if it is malformed."""
    tokens = re.findall(r"[^ \t\r]+", text or "")
    pairs = [token.partition(":")[::2] for token in tokens[1:]]
    numbers = tokens[:1] + [value for _, value in pairs]
    if not tokens or not all(
        _NUMBER_PATTERN.fullmatch(n) and math.isfinite(float(n)) for n in numbers
    ):
        return None
    if not all(re.fullmatch(r"[+-]?[0-9]+", idx) for idx, _ in pairs):
        return None
    indices = [0, *(int(idx) for idx, _ in pairs), 2**31]
    if any(a >= b for a, b in zip(indices, indices[1:])):
        return None
    return float(tokens[0]), [(int(idx), float(value)) for idx, value in pairs]


class Data:
    """A sparse matrix over the observed feature indices, with a label and an id per row."""

    def __init__(
        self, rows: Iterable[tuple[object, float, Entries]], bias: float = -1.0
    ):
        rows = list(rows)
        self.ids = [row_id for row_id, _, _ in rows]
        self.labels = np.array([label for _, label, _ in rows], float)
        cells = [
            (n, idx, val)
            for n, (_, _, entries) in enumerate(rows)
            for idx, val in entries
        ]
        if bias >= 0:
            bias_idx = max((idx for _, idx, _ in cells), default=0) + 1
            cells = sorted(cells + [(n, bias_idx, bias) for n in range(len(rows))])
        self.rows = np.array([cell[0] for cell in cells], int)
        self.values = np.array([cell[2] for cell in cells], float)
        self.keys, self.columns = np.unique(
            [cell[1] for cell in cells], return_inverse=True
        )

    @classmethod
    def from_examples(
        cls, data_dir: str, label_col: str, bias: float = -1.0, **filters: object
    ) -> Data:
        rows = sorted(read_rows(data_dir, "examples"), key=lambda row: row["row_id"])
        filtered = (
            r for r in rows if r[label_col] is not None and filters.items() <= r.items()
        )
        entries = (
            (r["row_id"], r[label_col], [(f["idx"], f["val"]) for f in r["features"]])
            for r in filtered
        )
        return cls(entries, bias)

    @classmethod
    def from_lines(cls, data_dir: str, bias: float = -1.0) -> Data:
        lines = read_rows(data_dir, "example_lines")
        parsed = {
            (r["file_name"], r["line_no"]): parse_line(r["line_text"]) for r in lines
        }
        return cls(((key, *parsed[key]) for key in sorted(parsed) if parsed[key]), bias)

    def times(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * w[self.columns], len(self.labels))

    def back(self, coefficients: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * coefficients[self.rows], len(self.keys)
        )

    def sparse_rows(self) -> list[tuple[np.ndarray, np.ndarray]]:
        offsets = np.searchsorted(self.rows, np.arange(1, len(self.labels)))
        return list(
            zip(np.split(self.columns, offsets), np.split(self.values, offsets))
        )

    def vector(self, rows: Iterable, key: str = "idx", value: str = "w") -> np.ndarray:
        """Convert result rows to a vector, asserting they cover exactly the observed indices."""
        pairs = sorted((row[key], row[value]) for row in rows)
        assert [idx for idx, _ in pairs] == self.keys.tolist()
        return np.array([w for _, w in pairs], float)


class Objective:
    """The objective ``penalty + cost * loss``; ``y`` is +1/-1, the response, or a class index."""

    def __init__(
        self, data: Data, y: np.ndarray, solver: int, cost=1.0, tube: float = 0.0
    ):
        self.data = data
        self.y = y
        self.solver = solver
        self.tube = tube
        self.costs = np.broadcast_to(np.asarray(cost, float), y.shape)
        self.l1 = solver in (5, 6)

    def value(self, w: np.ndarray) -> float:
        penalty = np.abs(w).sum() if self.l1 else (w * w).sum() / 2
        if self.solver == 4:
            z = np.stack([self.data.times(vector) for vector in w], axis=1)
            one_hot = np.arange(len(w)) == self.y[:, None]
            return penalty + self.costs @ (z + ~one_hot - z[one_hot][:, None]).max(
                axis=1
            )
        return penalty + self.costs @ self._terms(w)[0]

    def gradient(self, w: np.ndarray) -> np.ndarray:
        return self.data.back(self.costs * self._terms(w)[1]) + (0 if self.l1 else w)

    def gradient_size(self, w: np.ndarray) -> float:
        g = self.gradient(w)
        if self.l1:
            return np.where(
                w == 0, np.maximum(np.abs(g) - 1, 0), np.abs(g + np.sign(w))
            ).sum()
        return np.linalg.norm(g)

    def assert_stationary(self, w: np.ndarray, eps: float) -> None:
        minority_ratio = max(min((self.y > 0).sum(), (self.y < 0).sum()), 1) / len(
            self.y
        )
        tolerance = (
            eps
            * (1 if self.solver > 10 else minority_ratio)
            * self.gradient_size(0 * w)
        )
        assert self.gradient_size(w) <= tolerance * (1 + 1e-9)

    def minimizer(self) -> np.ndarray:
        """Find the optimal weights by damped Newton, or by accelerated proximal gradient for L1."""
        w = np.zeros(len(self.data.keys))
        if self.l1:
            return self._proximal_descent(w)
        tolerance = 1e-9 * self.gradient_size(w)
        while self.gradient_size(w) > tolerance:
            curvature = self.costs * self._terms(w)[2]
            step = conjugate_gradients(
                lambda v, curvature=curvature: v
                + self.data.back(curvature * self.data.times(v)),
                -self.gradient(w),
                np.ones_like(w),
                tolerance=1e-3,
            )[0]
            while self.value(w + step) > self.value(w) * (1 + 1e-14):
                step /= 2
            w = w + step
        return w

    def minimum(self) -> float:
        """Return the minimum, or a lower bound within 0.02% of it for non-smooth losses."""
        if self.solver == 4:
            return self._joint_dual_ascent()
        return (
            self._dual_ascent()
            if self.solver in (3, 13)
            else self.value(self.minimizer())
        )

    def _terms(self, w: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        z, y = self.data.times(w), self.y
        if self.solver in (0, 6, 7):
            error_prob = np.exp(-np.logaddexp(0, y * z))
            return (
                np.logaddexp(0, -y * z),
                -y * error_prob,
                error_prob * (1 - error_prob),
            )
        slack = np.maximum(
            np.abs(z - y) - self.tube if self.solver > 10 else 1 - y * z, 0
        )
        sign = np.sign(z - y) if self.solver > 10 else -y
        if self.solver in (3, 13):
            return slack, sign * (slack > 0), 0 * z
        return slack**2, 2 * sign * slack, 2.0 * (slack > 0)

    def _proximal_descent(self, w: np.ndarray) -> np.ndarray:
        eigvec = np.ones_like(w)
        for _ in range(50):
            eigvec = self.data.back(
                2 * self.costs * self.data.times(eigvec / np.linalg.norm(eigvec))
            )
        step_size = 0.9 / np.linalg.norm(eigvec)
        lookahead = w
        tolerance = 1e-5 * self.gradient_size(w)
        for n in range(20_000):
            updated = lookahead - step_size * self.gradient(lookahead)
            w, w_prev = np.sign(updated) * np.maximum(np.abs(updated) - step_size, 0), w
            lookahead = w + n / (n + 3) * (w - w_prev)
            if n % 50 == 0 and self.gradient_size(w) <= tolerance:
                break
        return w

    def _dual_ascent(self) -> float:
        rows = self.data.sparse_rows()
        y = self.y
        rng = np.random.default_rng(0)
        tube = self.tube if self.solver == 13 else 0.0
        lower = -self.costs * (1 if self.solver == 13 else y < 0)
        upper = self.costs * (1 if self.solver == 13 else y > 0)
        w = np.zeros(len(self.data.keys))
        beta = np.zeros(len(y))
        dual = 0.0
        while self.value(w) > dual * 1.0002:
            for n in rng.permutation(len(y)):
                columns, x = rows[n]
                squared_norm = max(x @ x, 1e-12)
                residual = beta[n] * squared_norm + y[n] - w[columns] @ x
                thresholded = (
                    math.copysign(max(abs(residual) - tube, 0), residual) / squared_norm
                )
                delta = min(max(thresholded, lower[n]), upper[n]) - beta[n]
                beta[n] += delta
                w[columns] += delta * x
            dual = y @ beta - tube * np.abs(beta).sum() - w @ w / 2
        return dual

    def _joint_dual_ascent(self) -> float:
        """Maximize the dual by shifting each instance's mass from least to most violated class."""
        rows = self.data.sparse_rows()
        rng = np.random.default_rng(0)
        one_hot = np.arange(self.y.max() + 1) == self.y[:, None]
        w = np.zeros((one_hot.shape[1], len(self.data.keys)))
        alpha, dual = one_hot * self.costs[:, None], 0.0
        while self.value(w) > dual * 1.0002:
            for n in rng.permutation(len(one_hot)):
                columns, x = rows[n]
                scores = w[:, columns] @ x + ~one_hot[n]
                target = scores.argmax()
                source = np.where(alpha[n] > 0, scores, np.inf).argmin()
                step = min(
                    (scores[target] - scores[source]) / max(2 * x @ x, 1e-12),
                    alpha[n, source],
                )
                for class_idx, delta in ((target, step), (source, -step)):
                    alpha[n, class_idx] += delta
                    w[class_idx, columns] -= delta * x
            dual = alpha[~one_hot].sum() - (w * w).sum() / 2
        return dual


def conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    b: np.ndarray,
    diagonal: np.ndarray,
    max_steps: int = 1000,
    tolerance: float = 1e-8,
    positive_curvature: bool = False,
) -> tuple[np.ndarray, int, bool]:
    """Run preconditioned CG; return the last iterate, the step count and whether it converged."""
    x, r, d = 0 * b, b, b / diagonal
    with np.errstate(all="ignore"):
        for step in range(max_steps + 1):
            if np.linalg.norm(b - matvec(x)) <= tolerance * np.linalg.norm(b):
                return x, step, True
            q, rho = matvec(d), r @ (r / diagonal)
            if step == max_steps or d @ q == 0 or (positive_curvature and d @ q < 0):
                break
            x, r = x + rho / (d @ q) * d, r - rho / (d @ q) * q
            d = r / diagonal + r @ (r / diagonal) / rho * d
    return x, step, False


def to_signed_labels(condition: np.ndarray) -> np.ndarray:
    return np.where(condition, 1.0, -1.0)
