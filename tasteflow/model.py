"""The factor model: a vector for every user and every movie, whose dot product predicts a rating."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

DEFAULT_SEED = 42
OTHER_KEY = {"user_id": "movie_id", "movie_id": "user_id"}


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters for alternating least squares (ALS) without an intercept.

    ``regularization`` is scaled by each user's or movie's rating count. Setting ``confidence`` enables implicit
    feedback: rating values are ignored, and an observed pair gets that much more weight than an unobserved one.
    """

    rank: int
    iterations: int
    regularization: float
    seed: int = DEFAULT_SEED
    confidence: float | None = None

    def __post_init__(self):
        if self.rank < 1 or self.iterations < 1 or self.regularization <= 0:
            raise ValueError(
                f"Rank, iterations and regularization must be positive: {self}"
            )
        if self.confidence is not None and self.confidence <= 0:
            raise ValueError(f"A confidence must be positive: {self}")


# The two standard models: a small, strongly regularised one and a larger, lightly regularised one.
RANK8 = AlsSettings(rank=8, iterations=20, regularization=0.5)
RANK12 = AlsSettings(rank=12, iterations=10, regularization=0.1)
PRESETS = {"rank8": RANK8, "rank12": RANK12}

# The implicit-feedback model, which predicts which movies a user rates. Tuned by hit rate on held-out ratings.
IMPLICIT = AlsSettings(rank=8, iterations=10, regularization=0.3, confidence=4.0)


@dataclass(frozen=True)
class FactorModel:
    """Latent factors: ``users`` has ``user_id`` and ``features``; ``movies`` has ``movie_id`` and ``features``."""

    users: DataFrame
    movies: DataFrame
    rank: int


@dataclass(frozen=True)
class TrainedModel(FactorModel):
    """A factor model with its settings and the count and mean of its training ratings."""

    settings: AlsSettings
    n_ratings: int
    mean_rating: float | None
