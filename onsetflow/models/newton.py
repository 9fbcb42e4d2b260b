"""Newton's method for several convex losses that share each pass over the data.

A pass costs far more than solving a small linear system, so it pays to use the Hessian: models
with tens of parameters converge in about eight passes, whereas quasi-Newton methods need dozens
for each model.
"""

from collections.abc import Callable, Hashable, Mapping
from dataclasses import dataclass

import numpy as np

MAX_PASSES = 100
# The final step is applied without re-evaluating the loss. Convergence is quadratic, so the
# remaining error is about the square of that step.
STEP_TOLERANCE = 1e-4


@dataclass(frozen=True, eq=False)
class Loss:
    """A loss summed over ``n_rows`` examples, with its gradient and Hessian at one point."""

    n_rows: float
    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    def penalized(self, params: np.ndarray, penalty: np.ndarray) -> "Loss":
        """Return the loss plus ``params @ penalty @ params / 2``."""
        penalty_gradient = penalty @ params
        value = self.value + params @ penalty_gradient / 2
        return Loss(
            self.n_rows, value, self.gradient + penalty_gradient, self.hessian + penalty
        )


ParamsByModel = Mapping[Hashable, np.ndarray]


def minimize(
    compute_losses: Callable[[ParamsByModel], Mapping[Hashable, Loss]],
    param_counts: Mapping[Hashable, int],
    penalty: Callable[[Loss], np.ndarray],
) -> dict[Hashable, np.ndarray]:
    """Find the parameters that minimize each model's penalized loss, starting from zero.

    ``compute_losses`` makes one pass for the given models and omits those without examples,
    whose parameters stay at zero. ``penalty`` builds a model's positive definite penalty matrix
    from its loss at zero. A step that increases the loss is halved until it no longer does.
    """
    solutions = {model: np.zeros(size) for model, size in param_counts.items()}
    candidates = dict(solutions)
    penalties, best_losses = {}, {}
    for _ in range(MAX_PASSES):
        if not candidates:
            return solutions
        next_candidates = {}
        for model, loss in compute_losses(candidates).items():
            params = candidates[model]
            if model not in penalties:
                penalties[model] = penalty(loss)
            loss = loss.penalized(params, penalties[model])
            if not loss.value <= best_losses.get(model, np.inf) * (1 + 1e-9):
                next_candidates[model] = (solutions[model] + params) / 2
                continue
            step = -np.linalg.solve(loss.hessian, loss.gradient)
            if np.allclose(params + step, params, rtol=1e-7, atol=STEP_TOLERANCE):
                solutions[model] = params + step
            else:
                solutions[model], best_losses[model] = params, loss.value
                next_candidates[model] = params + step
        candidates = next_candidates
    raise RuntimeError(f"no convergence in {MAX_PASSES} passes for {list(candidates)}")
