"""Test tie-breaking by document text for streamed versions with the same key and timestamp."""

from tests.support.compare import assert_rows
from tests.support.frames import create_df
from tests.support.world import at
from tiffin.runtime.scratch import Scratch
from tiffin.sources.tables import SCHEMAS
from tiffin.streaming.detail import LinePayments, _log_and_rank_versions


def count_shuffled_rows(node):
    if "QueryStage" in node.nodeName():
        return count_shuffled_rows(node.plan())
    children = node.children()
    shuffle_metric = node.metrics().get("shuffleRecordsWritten")
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    )


def test_ranking_shuffles_only_tied_documents(spark, warehouse):
    def rank_versions(documents):
        rows = [(key, at("2023-03-01"), text) for key, text in documents.items()]
        batch = create_df(spark, SCHEMAS["order_docs"], rows)
        versions = _log_and_rank_versions(
            warehouse, scratch, LinePayments.versions, batch
        )
        return versions.select("object_id", "document", "text_rank")

    single_version_docs = {f"o{i}": "{}" for i in range(50)}
    with Scratch(spark) as scratch:
        rank_versions({"tied": '{"n": 2}', "earlier": "{}"})
        ranked_df = rank_versions({"tied": '{"n": 1}', **single_version_docs})
        tied_rows = [("tied", '{"n": 1}', 1), ("tied", '{"n": 2}', 2)]
        assert_rows(
            ranked_df, [*tied_rows, *((key, "{}", 1) for key in single_version_docs)]
        )
    assert (
        count_shuffled_rows(
            ranked_df._jdf.queryExecution().executedPlan().executedPlan()
        )
        == 2
    )
