"""Argument validation shared by operators and jobs, so that invalid input fails before any work is done."""


def check_fraction(name: str, value: float) -> None:
    """Raise ``ValueError`` if ``value`` is outside [0, 1]."""
    if not 0 <= value <= 1:
        raise ValueError(f"{name} must lie between 0 and 1, got {value}")


def check_at_least(name: str, value: int, minimum: int) -> None:
    """Raise ``ValueError`` if ``value`` is less than ``minimum``."""
    if value < minimum:
        raise ValueError(f"{name} must be at least {minimum}, got {value}")


def check_cluster_count(k: int, num_points: int) -> None:
    """Raise ``ValueError`` unless ``k`` is between 1 and ``num_points``, inclusive."""
    if not 1 <= k <= num_points:
        raise ValueError(
            f"k must lie between 1 and the number of points ({num_points}), got {k}"
        )
