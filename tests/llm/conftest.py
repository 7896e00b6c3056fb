import pytest


@pytest.fixture
def no_broadcasts(spark_settings, monkeypatch):
    """Force every step onto its large-table code path and use small Arrow batches."""
    monkeypatch.setattr("tasteflow.operators.broadcasts.MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr("tasteflow.llm.grouping.LINKS_PER_TASK", 60)
    monkeypatch.setattr("tasteflow.llm.grouping.MAX_SEATS_PER_TASK", 3)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with spark_settings(settings):
        yield
