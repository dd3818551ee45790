"""SQL expressions that derive predictions from model header columns and decision values ``z``."""

from halfspace.solvers import SOLVERS, solver_condition

IS_REGRESSION = solver_condition(regression=True)
HAS_PROBABILITIES = solver_condition(loss="logistic")

SOLVER_NAME = "CASE solver {} END".format(
    " ".join(f"WHEN {solver.code} THEN '{solver.name}'" for solver in SOLVERS.values())
)

N_VECTORS = f"IF(nr_class = 2 AND NOT {solver_condition(loss='joint')}, 1, nr_class)"
N_SLOTS = "(CAST(nr_feature AS BIGINT) + IF(bias >= 0, 1, 0))"

# Binary: a score of exactly 0 predicts the second class. Multiclass: the first maximum breaks ties.
PREDICTION = f"""
    CASE WHEN {IS_REGRESSION} THEN get(z, 0)
         WHEN nr_class = 2 THEN get(class_labels, IF(get(z, 0) > 0, 0, 1))
         ELSE get(class_labels, CAST(array_position(z, array_max(z)) AS INT) - 1)
    END"""


def softplus(value: str) -> str:
    """Return SQL that computes ``ln(1 + exp(value))`` without overflow."""
    return f"(greatest({value}, 0D) + log1p(exp(-abs({value}))))"


def sigmoid(value: str) -> str:
    return f"(1 / (1 + exp(-({value}))))"


# Unnormalized class probabilities, in label order. With more than two classes, each sigmoid is
# divided by the largest so that they cannot all underflow to zero.
CLASS_ODDS = f"""
    IF(nr_class = 2,
       array({sigmoid("get(z, 0)")}, {sigmoid("-get(z, 0)")}),
       transform(z, v -> exp({softplus("-array_max(z)")} - {softplus("-v")})))"""
