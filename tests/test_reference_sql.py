"""Every query with reference SQL returns the same rows as DuckDB running it
over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from feedlake.plans import posts, sessions, text, topic
from tests.compare import assert_same_rows
from tests.conftest import TABLES, data_root


@pytest.mark.parametrize("query,sql", [
    (posts.post_engagement_by_source, posts.ENGAGEMENT_BY_SOURCE_SQL),
    (posts.validate_posts, posts.VIOLATIONS_SQL),
    (posts.md5_key_collisions, posts.MD5_COLLISIONS_SQL),
    (sessions.dedup_sessions, sessions.DEDUP_SESSIONS_SQL),
    (sessions.conversion_by_visit_kind, sessions.VISIT_KIND_SQL),
    (sessions.session_paths, sessions.SESSION_PATHS_SQL),
    (sessions.purchase_funnel_by_channel, sessions.FUNNEL_SQL),
    (sessions.last_touch_attribution, sessions.LAST_TOUCH_SQL),
    (sessions.visitor_retention_by_month, sessions.RETENTION_SQL),
    (sessions.products_viewed_together, sessions.VIEWED_TOGETHER_SQL),
    (text.distinctive_words_per_path, text.DISTINCTIVE_WORDS_SQL),
    (topic.decode_payloads, topic.DECODE_PAYLOADS_SQL),
    (topic.unwrap_push_events, topic.UNWRAP_PUSH_EVENTS_SQL),
    (text.word_count_table, text.WORD_COUNT_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_odd_tables_match_sql(spark, query, sql):
    """The same on the small copy of the tables with nulls and repeats."""
    odd = data_root("odd")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd}/{name}.parquet')")
    assert_same_rows(query(spark, odd).collect(), con.execute(sql).fetchall())
