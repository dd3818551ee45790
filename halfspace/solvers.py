"""Solver codes used in training options and model files, and the objective each minimizes."""

from __future__ import annotations

from typing import NamedTuple


class Solver(NamedTuple):
    code: int
    name: str
    loss: str
    l1: bool
    default_eps: float
    default_tolerance: float

    @property
    def regression(self) -> bool:
        return self.loss in ("squared_tube", "absolute_tube")


# Fields: code, name in model files, loss, L1 penalty, default for -e, and the corresponding
# relative gradient tolerance (relative duality gap for non-smooth losses). Solvers with the same
# loss and penalty have the same optimum and are trained the same way.
SOLVERS = {
    solver.code: solver
    for solver in (
        Solver(0, "L2R_LR", "logistic", False, 0.01, 0.01),
        Solver(1, "L2R_L2LOSS_SVC_DUAL", "squared_hinge", False, 0.1, 0.01),
        Solver(2, "L2R_L2LOSS_SVC", "squared_hinge", False, 0.01, 0.01),
        Solver(3, "L2R_L1LOSS_SVC_DUAL", "hinge", False, 0.1, 0.01),
        Solver(4, "MCSVM_CS", "joint", False, 0.1, 0.02),
        Solver(5, "L1R_L2LOSS_SVC", "squared_hinge", True, 0.01, 0.01),
        Solver(6, "L1R_LR", "logistic", True, 0.01, 0.01),
        Solver(7, "L2R_LR_DUAL", "logistic", False, 0.1, 0.01),
        Solver(11, "L2R_L2LOSS_SVR", "squared_tube", False, 0.001, 0.001),
        Solver(12, "L2R_L2LOSS_SVR_DUAL", "squared_tube", False, 0.1, 0.001),
        Solver(13, "L2R_L1LOSS_SVR_DUAL", "absolute_tube", False, 0.1, 0.02),
    )
}


def solver_condition(**attributes: object) -> str:
    """Build a SQL predicate on ``solver``, e.g. ``solver_condition(loss="hinge", l1=False)``."""
    codes = [
        str(solver.code)
        for solver in SOLVERS.values()
        if all(getattr(solver, name) == value for name, value in attributes.items())
    ]
    return f"(solver IN ({', '.join(codes)}))"
