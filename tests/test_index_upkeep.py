"""Test that the cost of an incremental index update is proportional to the changed data."""

from crawlweave.plans.frames import union_all
from crawlweave.sources.store import Store
from tests.costs import measured_costs, random_text_sql, without_broadcasts
from tests.stores import assert_index_is_current


def test_incremental_update_shuffles_only_changed_page_text(spark, tmp_path):
    session = without_broadcasts(spark)
    store = Store.open(session, str(tmp_path))
    content_expr = f"replace({random_text_sql(100)}, ' ') AS content"
    pages_df = union_all(
        [store.state.pages, session.range(500).selectExpr("id AS url_id", content_expr)]
    )
    store = store.publish(store.state.replace(pages=pages_df)).rebuild_index()
    pages_df = store.state.pages.selectExpr(
        "* EXCEPT (title)", "IF(url_id < 3, 'new', title) title"
    )
    changed_ids_df = session.range(3).toDF("url_id")
    with measured_costs(spark) as costs:
        store = store.publish(
            store.state.replace(pages=pages_df), changed_pages=changed_ids_df
        )
    assert_index_is_current(store)
    assert 0 < costs.shuffled_bytes < 500 * 3200 / 5
