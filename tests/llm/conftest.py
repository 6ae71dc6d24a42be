from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from quotabook.llm import decontamination
from quotabook.llm.latent_space import fit_latent_space, to_term_buckets
from quotabook.llm.texts import Words
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    location = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).write.parquet(location)
    return spark.read.parquet(location)


@pytest.fixture(scope="session")
def no_docs(odd_docs: DataFrame) -> DataFrame:
    return odd_docs.filter("n_chars < 0")


@pytest.fixture
def share_in_space(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], float]:
    """Measure the fraction of a passage's vector norm retained in decontamination's last fitted latent space."""
    fitted_spaces = []

    def fit_and_record(*args, **kwargs):
        fitted_spaces.append(fit_latent_space(*args, **kwargs))
        return fitted_spaces[-1]

    def compute_projection_ratio(passage: str) -> float:
        space = fitted_spaces[-1]
        terms = to_term_buckets(Words.alphanumeric(pa.array([passage])).hashes())
        vector = np.bincount(
            terms % len(space.basis), space.term_weights[terms], len(space.basis)
        )
        return np.linalg.norm(vector @ space.basis) / np.linalg.norm(vector)

    monkeypatch.setattr(decontamination, "fit_latent_space", fit_and_record)
    return compute_projection_ratio
