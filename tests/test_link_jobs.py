import re
from collections import Counter

from pagemill.plans import links as jobs
from tests.plain import dumps, graphs
from tests.support import assert_rows, group_by, select_fields, records


def get_page_ids_by_title(data_dir):
    return {
        page.title: page_id
        for page_id, page in sorted(dumps.page_table(data_dir).items())
    }


def build_link_rows(data_dir):
    counts = Counter()
    ids_by_title = get_page_ids_by_title(data_dir)
    for page in dumps.page_table(data_dir).values():
        for link_text in re.findall(r"\[\[([^\[\]]*)\]\]", page.text or ""):
            words = re.split("[|#]", link_text)[0].replace("_", " ").split(" ")
            if target := " ".join(filter(None, words)):
                counts[
                    page.page_id,
                    re.sub("^[a-z]", lambda match: match[0].upper(), target),
                ] += 1
    return [
        (page_id, target, n, ids_by_title.get(target))
        for (page_id, target), n in counts.items()
    ]


def resolve_redirects(data_dir):
    pages = dumps.page_table(data_dir)
    ids_by_title = get_page_ids_by_title(data_dir)
    resolutions = {}
    for start in (page_id for page_id, page in pages.items() if page.redirect_to):
        current, visited = start, set()
        while (
            current is not None
            and pages[current].redirect_to
            and current not in visited
        ):
            visited.add(current)
            current = ids_by_title.get(pages[current].redirect_to)
        if current is None or current in visited:
            resolutions[start] = ("broken" if current is None else "loop"), None, None
        else:
            resolutions[start] = "resolved", current, len(visited)
    return resolutions


def get_page_ids_in_namespace(data_dir, ns):
    return {
        page_id for page_id, page in dumps.page_table(data_dir).items() if page.ns == ns
    }


def test_page_links(spark, data_dir):
    assert_rows(jobs.page_links(spark, data_dir), build_link_rows(data_dir))


def test_wanted_pages(spark, data_dir):
    unmatched_links = group_by(
        (row for row in build_link_rows(data_dir) if row[3] is None), lambda row: row[1]
    )
    expected = [
        (
            target,
            len(rows),
            sum(row[2] for row in rows),
            min(row[0] for row in rows),
            1
            + sum(
                len(other_rows) > len(rows) for other_rows in unmatched_links.values()
            ),
        )
        for target, rows in unmatched_links.items()
    ]
    assert_rows(jobs.wanted_pages(spark, data_dir), expected)


def test_resolve_redirects(spark, data_dir):
    expected = [
        (page_id, *resolution)
        for page_id, resolution in resolve_redirects(data_dir).items()
    ]
    assert_rows(jobs.resolve_redirects(spark, data_dir), expected)


def test_page_rank(spark, data_dir):
    redirect_targets = {
        page_id: resolution[1]
        for page_id, resolution in resolve_redirects(data_dir).items()
    }
    nodes = get_page_ids_in_namespace(data_dir, 0) - redirect_targets.keys()
    resolved_links = {
        (row[0], redirect_targets.get(row[3], row[3]))
        for row in build_link_rows(data_dir)
    }
    edges = [
        (src, dst) for src, dst in resolved_links if src != dst and {src, dst} <= nodes
    ]
    assert_rows(
        jobs.page_rank(spark, data_dir), graphs.page_rank(nodes, edges), tolerance=1e-8
    )


def test_connected_components(spark, data_dir):
    nodes = get_page_ids_in_namespace(data_dir, 0)
    edges = [
        (row[0], row[3])
        for row in build_link_rows(data_dir)
        if {row[0], row[3]} <= nodes
    ]
    assert_rows(jobs.link_components(spark, data_dir), graphs.components(nodes, edges))


def test_category_depths(spark, data_dir):
    categories = get_page_ids_in_namespace(data_dir, 14)
    pages = dumps.page_table(data_dir)
    members = graphs.build_adjacency_list(
        (dst, src) for src, _, _, dst in build_link_rows(data_dir) if src != dst
    )
    children = {category: members[category] & categories for category in categories}
    root = max(
        category for category in categories if pages[category].title == "Category:Root"
    )
    depths = graphs.compute_distances(root, children)
    branch_depths = {
        branch: graphs.compute_distances(branch, children) for branch in children[root]
    }
    expected = []
    for category in categories:
        depth = depths.get(category)
        branches = [
            branch
            for branch in branch_depths
            if depth and branch_depths[branch].get(category) == depth - 1
        ]
        expected.append(
            (category, depth, min(branches, default=None), len(members[category]))
        )
    assert_rows(jobs.category_depths(spark, data_dir), expected)


def test_approx_top_link_targets(spark, data_dir):
    exact_counts = Counter()
    for _, target, n_links, _ in build_link_rows(data_dir):
        exact_counts[target] += n_links
    error_bound = exact_counts.total() / 1000
    result_df = jobs.approx_top_link_targets(spark, data_dir)
    estimates = dict(select_fields(records(result_df), "target approx_links"))
    assert {
        target for target, n in exact_counts.items() if n >= 2 * error_bound
    } <= estimates.keys()
    for target, estimate in estimates.items():
        assert estimate >= 1 and exact_counts[target] >= error_bound >= abs(
            estimate - exact_counts[target]
        )
