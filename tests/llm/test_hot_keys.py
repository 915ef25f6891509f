"""Test that a hot key covering a third of the rows is spread across tasks and that unchanged texts are not shuffled."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from lotwise.llm.class_model import ClassModel
from lotwise.llm.decontamination import flag_contaminated
from lotwise.llm.line_dedup import drop_common_lines
from lotwise.llm.manifest import audit_copies
from lotwise.llm.near_dedup import drop_near_duplicates
from tests.llm.corpus import to_multiset, documents, make_text
from tests.test_plans import SCALED_DOWN_SETTINGS

REPEATED_LINE = make_text(1, 14)

OPERATORS = {
    "line dedup": drop_common_lines,
    "decontamination": lambda docs: flag_contaminated(
        docs, documents(docs.sparkSession, [(1, REPEATED_LINE)]).toDF("item_id", "text")
    ),
    "language model": lambda docs: ClassModel.fit(docs, rounds=0).score(docs),
    "manifest": lambda docs: audit_copies(
        docs.selectExpr("*", "'' AS source", "'' AS lang", "0 AS n_chars"), "text"
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_key_is_spread_across_tasks(spark, settings, name):
    settings(SCALED_DOWN_SETTINGS)
    docs = spark.range(0, 18_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "md5(string(id)) AS note"
    )
    result = OPERATORS[name](docs.withColumn("text", lit(REPEATED_LINE))).withColumn(
        "task", spark_partition_id()
    )
    rows_per_task = (
        result.toArrow().to_pandas().query("doc_id == 0").task.value_counts()
    )
    assert rows_per_task.sum() == 6000 and rows_per_task.max() <= 3000


@pytest.mark.parametrize("operator", [drop_common_lines, drop_near_duplicates])
def test_unchanged_texts_are_not_shuffled(spark, operator):
    docs = spark.range(0, 600, 1, 6).selectExpr(
        "id AS doc_id", "md5(string(id)) AS text"
    )
    result = operator(
        docs.withColumn(
            "text", when(col("doc_id") < 9, REPEATED_LINE).otherwise(col("text"))
        )
    )
    partition_pair_counts = to_multiset(
        result.where("doc_id >= 100").selectExpr(
            "doc_id DIV 100", "spark_partition_id()"
        )
    )
    assert (
        len(
            {
                task
                for (_, task), row_count in partition_pair_counts.items()
                if row_count >= 98
            }
        )
        == 5
    )
