import pytest

from tasteflow.llm import queries
from tasteflow.llm.__main__ import COMMANDS, main


def test_query_writes_full_result(spark, sample_data, output):
    main(["duplicate_embeddings", sample_data, "--result", output])
    result = spark.read.parquet(output)
    assert result.columns[:4] == ["vec_id", "n_links", "component_id", "kept"]
    assert (
        result.count()
        == queries.read_corpus_table(spark, sample_data, "embeddings").count()
    )


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in COMMANDS)
