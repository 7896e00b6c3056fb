"""Test helpers for writing small tables, comparing results and computing brute-force reference values."""

import uuid
from collections import defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tasteflow.plans.inputs import MODEL_CTE, REPLIES_CTE, VALID_RATINGS_CTE
from tasteflow.sources.tables import SCHEMAS


def write_rows(data_dir, table_name, rows):
    """Append rows to the table ``table_name`` in ``data_dir`` as a new Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def run_sql(data_dir, sql) -> pd.DataFrame:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return pa.table(connection.sql(sql)).to_pandas()


def read_usable_ratings(data_dir) -> pd.DataFrame:
    return run_sql(data_dir, f"WITH {VALID_RATINGS_CTE} SELECT * FROM usable")


def read_personal_ratings(data_dir) -> pd.DataFrame:
    return run_sql(data_dir, f"WITH {REPLIES_CTE} SELECT * FROM personal")


def read_stored_vectors(data_dir, entity) -> dict:
    """Return the stored model's valid user or movie vectors, keyed by id."""
    return vectors_by_id(
        run_sql(data_dir, f"WITH {MODEL_CTE} SELECT * FROM {entity}_vectors")
    )


def read_catalogue_vectors(data_dir) -> dict:
    movie_ids = set(run_sql(data_dir, "SELECT movie_id FROM movies").movie_id)
    return {
        movie: vector
        for movie, vector in read_stored_vectors(data_dir, "movie").items()
        if movie in movie_ids
    }


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas() if isinstance(df, DataFrame) else df


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples, sorted with nulls first."""
    return [tuple(row) for row in df.orderBy(df.columns).collect()]


def vectors_by_id(df) -> dict:
    """Map each id in the first column to the vector in the last column."""
    df = to_pandas(df)
    return {
        key: np.array(vector, dtype=float)
        for key, vector in zip(df.iloc[:, 0], df.iloc[:, -1])
    }


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two DataFrames have the same columns and rows, ignoring row order."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    sort_cols = sorted(actual.columns, key=lambda name: actual[name].dtype.kind == "f")
    actual, expected = (
        df.sort_values(sort_cols, ignore_index=True) for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=0, atol=tolerance
    )


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def predict_ratings(df, user_vectors, movie_vectors) -> np.ndarray:
    return np.array(
        [
            user_vectors[user] @ movie_vectors[movie]
            for user, movie in zip(df.user_id, df.movie_id)
        ]
    )


def user_movie_pairs(df) -> set:
    return set(zip(df.user_id, df.movie_id))


def solve_ridge_vectors(
    ratings, id_col, fixed_id_col, fixed_vectors, regularization=0.1
) -> dict:
    """Solve each id's ridge regression from the augmented design matrix rather than the normal equations."""
    groups = defaultdict(list)
    for entity_id, fixed_id, rating in zip(
        ratings[id_col], ratings[fixed_id_col], ratings.rating
    ):
        if fixed_id in fixed_vectors:
            groups[entity_id].append((fixed_vectors[fixed_id], rating))
    vectors = {}
    for entity_id, observations in groups.items():
        design, targets = map(np.array, zip(*observations))
        penalty = np.sqrt(regularization * len(targets)) * np.eye(design.shape[1])
        vectors[entity_id] = np.linalg.lstsq(
            np.vstack([design, penalty]), np.r_[targets, np.zeros(len(penalty))]
        )[0]
    return vectors


def brute_force_recommendations(
    user_vectors, movie_vectors, seen, k=50, decimals=None
) -> pd.DataFrame:
    """Return each user's top ``k`` unseen movies by scoring and sorting every user-movie pair."""
    movie_ids = np.array(sorted(movie_vectors))
    matrix = np.array([movie_vectors[movie] for movie in movie_ids])
    seen_by_user = defaultdict(list)
    for user, movie in seen:
        seen_by_user[user].append(movie)
    rows = []
    for user, vector in user_vectors.items() if movie_vectors else ():
        scores = sum((matrix * vector).T)
        scores = scores if decimals is None else scores.round(decimals)
        order = np.argsort(-scores, kind="stable")
        top_indices = order[~np.isin(movie_ids[order], seen_by_user[user])][:k]
        rows += [
            (user, rank, movie_ids[index], scores[index])
            for rank, index in enumerate(top_indices, 1)
        ]
    return pd.DataFrame(rows, columns=["user_id", "place", "movie_id", "score"])


def assert_valid_rankings(rankings, group_col, score_col, id_col):
    """Assert that each group is ranked from 1 by descending score, then lowest id, with no duplicate ids."""
    ordered = rankings.sort_values(
        [group_col, score_col, id_col], ascending=[True, False, True]
    )
    assert list(ordered.place) == list(ordered.groupby(group_col).cumcount() + 1)
    assert not rankings.duplicated([group_col, id_col]).any()
    assert np.isfinite(rankings[score_col]).all()


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_metrics(df: DataFrame, metric: str) -> list[int]:
    """Run the query and return the given metric for each shuffle, from last to first."""

    def walk(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            yield node.metrics().apply(metric).value()
        elif node_type.endswith("QueryStageExec"):
            yield from walk(node.plan())
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan().executedPlan()))
