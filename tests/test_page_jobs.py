import math
import re
import statistics
import unicodedata
from collections import Counter
from itertools import groupby

import pytest

from pagemill.plans import pages as jobs
from pagemill.sources.stored_table import load_table
from tests.plain import dumps
from tests.support import assert_rows, group_by, md5_hex, select_fields, records


def text_bytes(page):
    return len(page.text.encode()) if page and page.text else 0


def get_article_terms(data_dir):
    def count_terms(text):
        runs = groupby(text, lambda char: unicodedata.category(char)[0] in "LN")
        return Counter("".join(run).lower() for is_term, run in runs if is_term)

    pages = dumps.page_table(data_dir).values()
    return {
        p.page_id: count_terms(p.text)
        for p in pages
        if p.ns == 0 and p.text and not p.redirect_to
    }


def normalize_vector(vector):
    norm = math.hypot(*vector.values())
    return {term: weight / norm for term, weight in vector.items() if weight}


def test_parse_page_fields(spark, data_dir):
    expected = []
    for file_name, line_no, line in dumps.read_stored_lines(data_dir):
        page = dumps.parse(line)
        fields = [getattr(page, name, None) for name in dumps.PAGE_FIELDS]
        expected.append((file_name, line_no, page is not None, *fields))
    assert_rows(jobs.parse_page_fields(spark, data_dir), expected)


def test_load_page_table_quarantines_invalid_rows(spark, data_dir, tmp_path):
    columns = " ".join([*dumps.PAGE_FIELDS, "file_name n_copies"])
    pages_df = jobs.load_page_table(spark, data_dir, str(tmp_path))
    assert_rows(pages_df, select_fields(dumps.page_table(data_dir).values(), columns))
    invalid_rows = [
        row for row in dumps.read_stored_lines(data_dir) if not dumps.parse(row[2])
    ]
    assert_rows(load_table(spark, f"{tmp_path}/quarantine"), invalid_rows)


def test_upsert_page_table_merges_newer_dump(spark, data_dir):
    merged = {
        page_id: (page, "kept") for page_id, page in dumps.page_table(data_dir).items()
    }
    for page_id, page in dumps.build_newer_page_table(data_dir).items():
        if page_id not in merged:
            merged[page_id] = page, "inserted"
        elif dumps.revision_sort_key(page) > dumps.revision_sort_key(
            merged[page_id][0]
        ):
            merged[page_id] = page, "updated"
    expected = [
        (p.page_id, p.title, p.revision_id, md5_hex(p.text), action)
        for p, action in merged.values()
    ]
    assert_rows(jobs.upsert_page_table(spark, data_dir), expected)


def test_dump_diff(spark, data_dir):
    old_pages = dumps.page_table(data_dir)
    new_pages = dumps.build_newer_page_table(data_dir)
    expected = []
    for page_id in old_pages.keys() | new_pages.keys():
        old, new = old_pages.get(page_id), new_pages.get(page_id)
        if old and new:
            field_by_change = {
                "moved": "title",
                "edited": "text",
                "touched": "revision_id",
            }
            changes = [
                c
                for c, name in field_by_change.items()
                if getattr(old, name) != getattr(new, name)
            ]
        else:
            changes = ["added" if new else "removed"]
        if changes:
            titles = old and old.title, new and new.title
            expected.append(
                (page_id, changes[0], *titles, text_bytes(new) - text_bytes(old))
            )
    assert_rows(jobs.dump_diff(spark, data_dir), expected)


def test_namespace_profile(spark, data_dir):
    all_pages = dumps.page_table(data_dir).values()
    pages_by_namespace = group_by(
        all_pages, lambda page: "unknown" if page.ns is None else str(page.ns)
    )
    expected = [
        (
            scope,
            len(pages),
            sum(page.redirect_to is not None for page in pages),
            sum(page.text is None for page in pages),
            sum(map(text_bytes, pages)),
            statistics.median_low(map(text_bytes, pages)),
            len({page.user_id for page in pages} - {None}),
            max((page.revised_at for page in pages if page.revised_at), default=None),
        )
        for scope, pages in (
            pages_by_namespace | group_by(all_pages, lambda page: "all")
        ).items()
    ]
    assert_rows(jobs.namespace_profile(spark, data_dir), expected)


def test_contributor_activity(spark, data_dir):
    def get_contributor_and_year(page):
        anonymous_id = f"ip:{page.user_ip}" if page.user_ip else "unknown"
        return (
            anonymous_id if page.user_id is None else f"user:{page.user_id}"
        ), page.revised_at.year

    dated_pages = [
        page for page in dumps.page_table(data_dir).values() if page.revised_at
    ]
    counts_by_year = Counter(page.revised_at.year for page in dated_pages)
    expected = [
        (
            contributor,
            year,
            len(pages),
            sum(page.is_minor for page in pages),
            len({page.ns for page in pages} - {None}),
            min(page.revised_at for page in pages),
            max(page.revised_at for page in pages),
            len(pages) / counts_by_year[year],
        )
        for (contributor, year), pages in group_by(
            dated_pages, get_contributor_and_year
        ).items()
    ]
    assert_rows(jobs.contributor_activity(spark, data_dir), expected)


def test_search_pages(spark, data_dir):
    search_terms = ["velmora", "tuskel", "]] [[", "É"]
    expected = []
    for file_name, line_no, line in dumps.read_stored_lines(data_dir):
        lowercased = line.encode().lower().decode()
        matches = [
            (t, lowercased.count(t), lowercased.index(t))
            for t in search_terms
            if t in lowercased
        ]
        expected += [(file_name, line_no, *match) for match in matches]
    assert_rows(jobs.search_pages(spark, data_dir, [*search_terms, "Tuskel"]), expected)


def test_term_counts(spark, data_dir):
    term_freq, doc_freq = Counter(), Counter()
    for terms in get_article_terms(data_dir).values():
        term_freq.update(terms)
        doc_freq.update(terms.keys())
    assert_rows(
        jobs.term_counts(spark, data_dir),
        [(t, term_freq[t], doc_freq[t]) for t in term_freq],
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    valid_pages = dumps.parse_valid_pages(dumps.read_stored_lines(data_dir))
    groups = group_by(
        valid_pages,
        lambda page: (False, re.sub(r"-part-[0-9]{5,9}\Z", "", page.file_name)),
    )
    groups[True, ""] = valid_pages
    rows = records(jobs.approx_distinct_counts(spark, data_dir))
    assert sorted(select_fields(rows, "is_total stem")) == sorted(groups)
    for row in rows:
        pages = groups[row.is_total, row.stem]
        assert row.n_lines == len(pages)
        for estimate, field in [
            (row.approx_pages, "page_id"),
            (row.approx_users, "user_id"),
        ]:
            exact = len({getattr(page, field) for page in pages} - {None})
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_topic_clusters_assign_pages_to_nearest_centroid(spark, data_dir, tmp_path):
    articles = get_article_terms(data_dir)
    doc_freq = Counter(term for terms in articles.values() for term in terms)
    idf = {
        term: math.log(len(articles) / n_pages) for term, n_pages in doc_freq.items()
    }
    vectors = {
        page_id: normalize_vector(
            {term: (1 + math.log(n)) * idf[term] for term, n in terms.items()}
        )
        for page_id, terms in articles.items()
    }
    result_df = jobs.page_topic_clusters(spark, data_dir, str(tmp_path))
    assignments = select_fields(records(result_df), "page_id cluster")
    assert sorted(dict(assignments)) == sorted(
        page_id for page_id in vectors if vectors[page_id]
    )

    cluster_sizes = Counter(cluster for _, cluster in assignments)
    vector_sums = {cluster: Counter() for cluster in cluster_sizes}
    for page_id, cluster in assignments:
        vector_sums[cluster].update(vectors[page_id])
    centroids = {
        cluster: normalize_vector(total) for cluster, total in vector_sums.items()
    }

    def cosine_similarity(page_id, cluster):
        return sum(
            w * centroids[cluster].get(term, 0) for term, w in vectors[page_id].items()
        )

    is_nearest = [
        cosine_similarity(p, assigned)
        >= max(cosine_similarity(p, c) for c in cluster_sizes)
        for p, assigned in assignments
    ]
    assert sum(is_nearest) >= 0.9 * len(assignments)
    if len(assignments) >= 500:
        assert (
            sorted(cluster_sizes) == list(range(8))
            and max(cluster_sizes.values()) <= len(assignments) / 2
        )

    summary = records(load_table(spark, str(tmp_path)))
    assert dict(select_fields(summary, "cluster n_pages")) == cluster_sizes
    for topic in summary:
        top_weights = [
            weight for _, weight in vector_sums[topic.cluster].most_common(10)
        ]
        assert [
            vector_sums[topic.cluster][term] for term in topic.terms
        ] == pytest.approx(top_weights)
