"""SQL expressions for each solver's loss and its derivatives, used to audit stored models.

The expressions reference the model's header columns and the instance's ``label`` and decision
values ``z``. They also use the ``score`` and target ``y`` (+1, -1 or the regression response) for
the weight vector at ``class_pos``.
"""

from halfspace.functions.prediction import sigmoid, softplus
from halfspace.solvers import solver_condition

_HINGE_LOSS = "greatest(1 - y * score, 0D)"
_EPSILON_INSENSITIVE_LOSS = "greatest(abs(score - y) - tube_p, 0D)"
_ERROR_PROBABILITY = sigmoid("-y * score")

# The joint multiclass loss compares the true class with the top other class (the first on ties).
_TRUE_CLASS_INDEX = "CAST(array_position(class_labels, CAST(label AS INT)) - 1 AS INT)"
_OTHER_CLASS_SCORES = f"concat(slice(z, 1, {_TRUE_CLASS_INDEX}), array(double('-inf')), slice(z, {_TRUE_CLASS_INDEX} + 2, nr_class))"
_TOP_OTHER_CLASS_INDEX = (
    f"(array_position({_OTHER_CLASS_SCORES}, array_max({_OTHER_CLASS_SCORES})) - 1)"
)
_MULTICLASS_HINGE_LOSS = (
    f"greatest(1 + array_max({_OTHER_CLASS_SCORES}) - z[{_TRUE_CLASS_INDEX}], 0D)"
)


def _case_by_loss(**cases: str) -> str:
    branches = " ".join(
        f"WHEN {solver_condition(loss=loss)} THEN {sql}" for loss, sql in cases.items()
    )
    return f"(CASE {branches} END)"


# The joint multiclass loss is counted once per instance, on the true class's weight vector.
LOSS = _case_by_loss(
    logistic=softplus("-y * score"),
    squared_hinge=f"pow({_HINGE_LOSS}, 2)",
    hinge=_HINGE_LOSS,
    joint=f"IF(y > 0, {_MULTICLASS_HINGE_LOSS}, 0D)",
    squared_tube=f"pow({_EPSILON_INSENSITIVE_LOSS}, 2)",
    absolute_tube=_EPSILON_INSENSITIVE_LOSS,
)

LOSS_DERIVATIVE = _case_by_loss(
    logistic=f"-y * {_ERROR_PROBABILITY}",
    squared_hinge=f"-2 * y * {_HINGE_LOSS}",
    hinge=f"-y * sign({_HINGE_LOSS})",
    joint=f"IF({_MULTICLASS_HINGE_LOSS} > 0, IF(y > 0, -1D, CAST(class_pos = {_TOP_OTHER_CLASS_INDEX} AS DOUBLE)), 0D)",
    squared_tube=f"2 * sign(score - y) * {_EPSILON_INSENSITIVE_LOSS}",
    absolute_tube=f"sign(score - y) * sign({_EPSILON_INSENSITIVE_LOSS})",
)

LOSS_SECOND_DERIVATIVE = _case_by_loss(
    logistic=f"{sigmoid('score')} * {sigmoid('-score')}",
    squared_hinge=f"2 * sign({_HINGE_LOSS})",
    squared_tube=f"2 * sign({_EPSILON_INSENSITIVE_LOSS})",
)
