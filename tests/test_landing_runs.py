"""Compare landing file jobs with reference implementations on full snapshots."""

import gzip

from heliovane.plans import queries
from heliovane.specs import spec_sql
from tests.support import assert_rows_equal, connect_duckdb
from tests.test_raw_audits import audit_content


def extract_nonblank_lines(content):
    return [line for line in gzip.decompress(content).split(b"\n") if line.strip()]


def test_cleanup_assigns_first_matching_outcome_to_each_file(spark, snapshot):
    conn = connect_duckdb(snapshot)
    archived_lines = set(
        conn.sql(
            "SELECT source_stream, encode(line_text) FROM history_lines"
        ).fetchall()
    )
    from_clause = (
        f"({spec_sql('list_landing_files')}) JOIN landing_objects USING (object_key)"
    )
    files = conn.sql(
        f"SELECT object_key, source_stream, modified_epoch, content FROM {from_clause}"
    ).fetchall()

    def classify_file(site, mtime, content):
        if audit_content(content)[0] != "ok":
            return "unreadable", None, None
        is_missing = [
            (site, line) not in archived_lines
            for line in extract_nonblank_lines(content)
        ]
        outcome_if_archived = (
            "recent" if mtime >= queries.CLEANUP_CUT_OFF.timestamp() else "deleted"
        )
        return (
            "unarchived" if any(is_missing) else outcome_if_archived,
            len(is_missing),
            sum(is_missing),
        )

    expected = [
        (key, site, *classify_file(site, mtime, content))
        for key, site, mtime, content in files
    ]
    assert_rows_equal(queries.landing_cleanup(spark, snapshot), expected)
