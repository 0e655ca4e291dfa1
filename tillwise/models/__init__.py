"""Statistical models. All are fitted on the executors; only parameters and aggregates are collected."""


class ConvergenceWarning(UserWarning):
    """A fit reached its iteration limit without converging. The best result found so far is returned."""
