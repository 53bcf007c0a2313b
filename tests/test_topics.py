"""Tests for topic clustering, using synthetic articles."""

import random

import pytest

from pagemill.operators import topics
from tests.support import frame, select_fields, records


def find_topics(spark, articles, n_topics):
    articles_df = frame(
        spark, enumerate(articles), "page_id bigint, terms array<string>"
    )
    result = topics.find_topics(articles_df, n_topics)
    assignments = sorted(select_fields(records(result.pages), "page_id cluster"))
    return assignments, sorted(
        select_fields(records(result.summary), "cluster n_pages terms")
    )


def test_topics_are_independent_of_block_size(spark, monkeypatch):
    rng = random.Random(5)
    overlapping = [
        [f"w{n % 3 * 6 + rng.randrange(12)}" for _ in range(15)] for n in range(40)
    ]
    # These share no terms with other articles, so they start out equidistant from all centroids.
    outliers = [[f"loner{n}"] for n in range(6)]
    articles = 2 * (overlapping + outliers)
    assignments, summary = find_topics(spark, articles, 3)
    labels = [cluster for _, cluster in assignments]
    assert labels == 2 * labels[: len(articles) // 2] and set(labels) == {0, 1, 2}

    monkeypatch.setattr(topics, "BLOCK_WEIGHTS", 30)
    assert find_topics(spark, articles, 3) == (assignments, summary)


def test_fewer_pages_than_topics_or_blocks_yields_singleton_clusters(spark):
    assignments, summary = find_topics(
        spark, [["a", "b", "c", "c"], ["a", "d"], ["a"]], 8
    )
    summary_by_cluster = {
        cluster: (n_pages, terms) for cluster, n_pages, terms in summary
    }
    actual = [
        (page_id, *summary_by_cluster.pop(cluster)) for page_id, cluster in assignments
    ]
    assert actual == [(0, 1, ["c", "b"]), (1, 1, ["d"])] and not summary_by_cluster


@pytest.mark.parametrize("articles", [[], [["a"], ["a", "a"]]])
def test_returns_no_topics_without_nonzero_vectors(spark, articles):
    assert find_topics(spark, articles, 8) == ([], [])
