"""The index-export and table jobs against their DuckDB reference SQL."""

import math

import duckdb
import pytest

from chatsift.jobs import feed_jobs, index_jobs, lexicon_jobs, reference_sql

JOBS = {
    "USER_AVG_POSITIVITY": index_jobs.user_avg_positivity,
    "USER_AVG_NEGATIVITY": index_jobs.user_avg_negativity,
    "USER_SENTIMENT": index_jobs.user_sentiment,
    "PROJECT_ROUTING": index_jobs.project_routing,
    "MESSAGE_USER_SENTIMENT": index_jobs.message_user_sentiment,
    "FLAG_NEGATIVE_USERS": index_jobs.flag_negative_users,
    "FLAGGED_USERS": index_jobs.flagged_users,
    "BAN_ACTIONS": index_jobs.ban_actions,
    "DISTINCT_BAN_ACTIONS": index_jobs.distinct_ban_actions,
    "BAN_ACTIONS_PLATFORM_SCOPED": index_jobs.ban_actions_platform_scoped,
    "DEDUPE_INDEX_DOCUMENTS": index_jobs.dedupe_documents,
    "LOAD_LEXICON": lexicon_jobs.load_lexicon,
    "LOAD_LEXICON_RULES": lexicon_jobs.load_lexicon_rules,
    "EXTRACT_PAYLOAD": feed_jobs.extract_payload,
    "DEDUPE_FEED_RECORDS": feed_jobs.dedupe_feed_records,
    "ARCHIVE_GAPS": feed_jobs.archive_gaps,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, which):
    base = str(data_root / which)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["indexed_docs", "chat_feed", "sentiment_lexicon", "lexicon_rules"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.execute(getattr(reference_sql, name))
    cols = [d[0] for d in rel.description]
    expected = _rows(rel.fetchall())
    df = JOBS[name](spark, base)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert _rows(df.collect()) == expected
