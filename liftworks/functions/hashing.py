"""Hash-based bucketing that is deterministic across runs, retries and partition layouts."""

from liftworks.functions.expressions import double


def assignment_digest(experiment_id: str, user_id: str) -> str:
    """Return the SHA-256 hex digest of ``{experiment_id}:{user_id}``."""
    return f"sha2(concat({experiment_id}, ':', {user_id}), 256)"


def assignment_bucket(experiment_id: str, user_id: str) -> str:
    """Return a user's experiment traffic bucket: the digest's first 8 bytes divided by 2^64."""
    unsigned_hash = (
        f"conv(left({assignment_digest(experiment_id, user_id)}, 16), 16, 10)"
    )
    return f"(double({unsigned_hash}) / {double(2.0**64)})"
