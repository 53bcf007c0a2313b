import duckdb
import pytest

from pagemill.llm import jobs, jobs_sql
from tests.support import assert_rows

REFERENCE_SQL_BY_JOB = {
    jobs.repeated_passages: jobs_sql.SUBSTRING_DEDUP_SQL,
    jobs.archived_pages: jobs_sql.WARC_REVISITS_SQL,
    jobs.highest_products: jobs_sql.EXACT_TOP_K_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_sql(spark, sample_dir, job):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{sample_dir}/{table_name}.parquet'"
            )
        result_df = job(spark, sample_dir)
        expected = connection.sql(REFERENCE_SQL_BY_JOB[job])
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())
