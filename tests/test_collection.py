"""Test the school stats collection jobs against plain Python reference implementations."""

import math
import re
from collections import Counter
from html.parser import HTMLParser
from statistics import fmean
from xml.etree.ElementTree import Element, SubElement

import pytest
from pyspark.sql.functions import col

from tests.tables import (
    assert_same_rows,
    utc_timestamp,
    make_school_page,
    load,
    to_records,
    run_sql,
    write_tables,
)
from yearmark.columns import SCHOOL_STAT_COLUMNS, SCHOOL_CSV_HEADER
from yearmark.functions.figures import money, percentage
from yearmark.operators.pages import LABELS
from yearmark.plans import collection
from yearmark.plans.schools_sql import SCHOOL_MEANS
from yearmark.sources.outputs import open_output
from yearmark.streaming.pages import stream_school_facts


class ReferenceHtmlParser(HTMLParser):
    """Nests tags as written, which is enough for the fact boxes of the sample pages."""

    def __init__(self, html):
        super().__init__()
        self.path = [Element("root")]
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        element = SubElement(self.path[-1], tag)
        if tag not in ("br", "img", "input", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        while (
            tag in [element.tag for element in self.path] and self.path.pop().tag != tag
        ):
            pass

    def handle_data(self, data):
        SubElement(self.path[-1], "text").text = data


def reference_texts(html):
    root = ReferenceHtmlParser(html or "").path[0]
    prev_sibling_text = {}
    for parent in root.iter():
        children = [child for child in parent if child.tag != "text"]
        prev_sibling_text |= {
            b: a.findtext("text", "") for a, b in zip(children, children[1:])
        }
    label_matches = (
        [e for e in root.iter() if label in prev_sibling_text.get(e, "")]
        for label in LABELS
    )
    texts = (
        "".join(matches[0].itertext()) if matches else None for matches in label_matches
    )
    return [text and " ".join(text.split()) for text in texts]


def reference_school_stats(html):
    def parse_number(text):
        return (
            float(text)
            if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text)
            else None
        )

    cost, *rates = (text or "" for text in reference_texts(html))
    amount = parse_number(re.sub("[^0-9.]", "", cost))
    percents = [parse_number(r[:-1].strip()) for r in rates]
    return [
        amount and amount * (1000 if "K" in cost else 1),
        *[p and p / 100 for p in percents],
    ]


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def load_distinct_pages(data_dir):
    """Return the pages deduplicated by page_id, oldest first."""
    pages = {page["page_id"]: page for page in load(data_dir, "school_pages")}
    return sorted(
        pages.values(), key=lambda page: (page["fetched_at"], page["page_id"])
    )


def expected_collected_rows(data_dir):
    """Return the rows that the collection job should append."""
    existing = {row["university"] for row in load(data_dir, "school_stats")}
    pending = {row["title"] for row in load(data_dir, "school_worklist")} - existing
    latest_html = {
        page["title"]: page["html"]
        for page in load_distinct_pages(data_dir)
        if page["title"] in pending
    }
    return [
        (title, *reference_school_stats(html)) for title, html in latest_html.items()
    ]


def expected_table_after_collection(data_dir):
    existing_rows = [(*row.values(), False) for row in load(data_dir, "school_stats")]
    return existing_rows + [(*row, True) for row in expected_collected_rows(data_dir)]


def test_parses_money_and_percentages(spark):
    money_cases = {
        **{
            "$23.5K": 23_500.0,
            "$23,400": 23_400.0,
            "$23k": 23.0,
            "$1.2M": 1.2,
            "5.": 5.0,
        },
        **{"$12K–$15K": 1_215_000.0, "-$5": 5.0},
        **dict.fromkeys(
            ["$1.2.3", "––", "", "K", ".", "$５", "9" * 400, "9" * 307 + "K", None]
        ),
    }
    percentage_cases = {
        **{
            "85%": 0.85,
            "85 %": 0.85,
            "-5%": -0.05,
            "+.5%": 0.005,
            "855": 0.85,
            "85🎓": 0.85,
        },
        **dict.fromkeys(
            ["85,5%", "<5%", "1e2%", "NaN%", "5d%", "8", "%", "", "––", None]
        ),
    }
    for parse, cases in ((money, money_cases), (percentage, percentage_cases)):
        texts_df = spark.createDataFrame([(text,) for text in cases], "text string")
        assert dict(texts_df.select("text", parse(col("text"))).collect()) == cases


def test_fact_texts(spark, data):
    expected = [
        (page["page_id"], label, text)
        for page in load_distinct_pages(data)
        for label, text in zip(LABELS, reference_texts(page["html"]))
    ]
    assert_same_rows(collection.page_fact_texts(spark, data), expected)


@pytest.mark.parametrize("job", [collection.page_fact_values, stream_school_facts])
def test_fact_values(spark, data, job):
    expected = [
        (
            page["page_id"],
            page["title"],
            page["fetched_at"],
            *reference_school_stats(page["html"]),
        )
        for page in load_distinct_pages(data)
    ]
    assert_same_rows(job(spark, data), expected)


def test_stats_do_not_depend_on_arrow_settings(spark, awkward_data, unusual_arrow):
    expected = [
        (page["page_id"], *reference_school_stats(page["html"]))
        for page in load_distinct_pages(awkward_data)
    ]
    stats_df = collection.page_fact_values(spark, awkward_data)
    assert_same_rows(stats_df.select("page_id", *SCHOOL_STAT_COLUMNS), expected)


def test_fact_yield(spark, data):
    groups = {}
    for page in load_distinct_pages(data):
        month = page["fetched_at"].date().replace(day=1)
        html = page["html"]
        for label, text, value in zip(
            LABELS, reference_texts(html), reference_school_stats(html)
        ):
            status = {None: "absent", "––": "no_data"}.get(
                text, "bad" if value is None else "read"
            )
            groups.setdefault((month, label), Counter())[status] += 1
    expected = [
        (
            *key,
            counts.total(),
            counts["absent"],
            counts["no_data"],
            counts["read"],
            counts["bad"],
        )
        for key, counts in groups.items()
    ]
    assert_same_rows(collection.page_fact_yield(spark, data), expected)


def test_collection_appends_each_pending_school_once(spark, data, tmp_path):
    for _ in range(2):
        result_df = collection.collect_school_facts(spark, data, str(tmp_path))
        assert_same_rows(result_df, expected_table_after_collection(data))


def test_collection_uses_latest_page_even_without_stats(
    spark, awkward_data, as_if_large
):
    result_df = collection.collect_school_facts(spark, awkward_data)
    assert_same_rows(
        result_df.filter("appended").drop("appended"),
        [
            ("New", 30_000.0, None, None),
            ("Refused", None, None, None),
            ("new", None, None, 0.09),
        ],
    )


@pytest.mark.parametrize("n_written", [1, 9, 17])
def test_collection_resumes_after_partial_write(
    spark, awkward_data, tmp_path, n_written
):
    expected = expected_table_after_collection(awkward_data)
    schema = f"university string, {' double, '.join(SCHOOL_STAT_COLUMNS)} double, appended boolean"
    path = tmp_path / "school_stats.parquet"
    spark.createDataFrame(expected[:n_written], schema).write.parquet(str(path))
    existing_files = {file: file.read_bytes() for file in path.glob("part-*")}

    assert_same_rows(
        collection.collect_school_facts(spark, awkward_data, str(tmp_path)), expected
    )
    assert all(file.read_bytes() == content for file, content in existing_files.items())


def test_pending_school_is_collected_once_its_page_arrives(spark, tmp_path):
    tables = {"school_worklist": [(1, "A")], "school_stats": [], "school_pages": []}
    data_dir = write_tables(tmp_path / "in", **tables)
    assert collection.collect_school_facts(spark, data_dir, str(tmp_path)).isEmpty()
    write_tables(data_dir, school_pages=[(1, "A", utc_timestamp(), make_school_page())])
    result_df = collection.collect_school_facts(spark, data_dir, str(tmp_path))
    assert_same_rows(result_df, [("A", 20_000.0, 0.8, 0.5, True)])


def test_refreshes_school_means_only_for_affected_profiles(spark, data, tmp_path):
    profiles = load(data, "profiles")
    new_rows = expected_collected_rows(data)
    all_stats = load(data, "school_stats") + new_rows
    updated_dir = write_tables(
        tmp_path / "after", profiles=profiles, school_stats=all_stats
    )
    expected_means = run_sql(updated_dir, SCHOOL_MEANS)
    old_means, new_means = (
        {row["id"]: list(row.values())[2:] for row in to_records(means)}
        for means in (run_sql(data, SCHOOL_MEANS), expected_means)
    )
    affected_pairs = {
        (profile["id"], school["title"])
        for profile in profiles
        for school in (profile["experience"] and profile["education"]) or []
        if school and school["title"] in {row[0] for row in new_rows}
    }
    expected = [
        (i, n, *old_means[i], *new_means[i])
        for i, n in Counter(i for i, _ in affected_pairs).items()
    ]

    versions = []
    for _ in range(2):
        assert_same_rows(
            collection.refresh_school_means(spark, data, str(tmp_path)), expected
        )
        versions.append(open_output(spark, f"{tmp_path}/means"))
        assert_same_rows(versions[-1].read("school_means"), expected_means)
    assert versions[0] == versions[1]


def test_merge_never_overwrites_known_stat_with_null(spark, data, tmp_path):
    existing, updates = {}, {}
    for name, *stats in (row.values() for row in load(data, "school_stats")):
        existing.setdefault(name, []).append(stats)
    for page in load_distinct_pages(data):
        stats = {
            i: value
            for i, value in enumerate(reference_school_stats(page["html"]))
            if value is not None
        }
        updates.setdefault(page["title"], {}).update(stats)

    def expected_stat(name, index):
        values = [row[index] for row in existing.get(name, [])]
        finite_values = [
            value for value in values if value is not None and math.isfinite(value)
        ]
        return updates.get(name, {}).get(
            index, fmean(finite_values) if finite_values else None
        )

    def expected_action(name):
        return (
            "inserted"
            if name not in existing
            else "updated" if updates.get(name) else "kept"
        )

    names = (existing.keys() | updates.keys()) - {None}
    expected = [
        (name, *[expected_stat(name, i) for i in range(3)], expected_action(name))
        for name in names
    ]
    assert_same_rows(
        collection.merge_school_stats(spark, data, str(tmp_path)), expected
    )
    rerun_df = collection.merge_school_stats(spark, data, str(tmp_path))
    assert_same_rows(rerun_df.drop("action"), [row[:-1] for row in expected])


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_older_page_never_overwrites_newer_stat(spark, tmp_path, order):
    january_html = make_school_page("$1K", "10%", None)
    june_html = make_school_page(None, "90%", None)
    pages = [
        (1, "A", utc_timestamp(1), january_html),
        (2, "A", utc_timestamp(6), june_html),
    ]
    for batch_id, page in enumerate(pages[i] for i in order):
        tables = {"school_stats": [("A", 5.0, 0.5, 0.5)], "school_pages": [page]}
        batch_dir = write_tables(tmp_path / str(batch_id), **tables)
        merged_df = collection.merge_school_stats(spark, batch_dir, f"{tmp_path}/out")
    assert_same_rows(merged_df, [("A", 1_000.0, 0.9, 0.5, "updated")])
    assert open_output(spark, f"{tmp_path}/out").folder.endswith("v000003")


def test_csv_collection_appends_only_missing_rows(spark, data, tmp_path):
    expected = [
        (
            name or None,
            *(x if x is not None and math.isfinite(x) else None for x in stats),
        )
        for name, *stats in (row.values() for row in load(data, "school_stats"))
    ]
    worklist_titles = {row["title"] for row in load(data, "school_worklist")} - {""}
    early_pages = [
        page
        for page in load_distinct_pages(data)
        if page["fetched_at"] < utc_timestamp(7)
    ]
    for available_pages in (early_pages, load_distinct_pages(data)):
        pending = worklist_titles - {row[0] for row in expected}
        latest_html = {
            page["title"]: page["html"]
            for page in available_pages
            if page["title"] in pending
        }
        expected += [
            (title, *reference_school_stats(html))
            for title, html in latest_html.items()
        ]
    assert_same_rows(
        collection.collect_school_csv(spark, data, str(tmp_path)), expected
    )


def test_csv_collection_is_resumable_and_idempotent(spark, tmp_path):
    existing_rows = [
        ("A", 1.0, None, 0.5),
        ("A", 1.0, None, 0.5),
        ("B", None, None, None),
    ]
    pages = [
        (1, "C", utc_timestamp(1), make_school_page("$1K")),
        (2, "C", utc_timestamp(9), make_school_page()),
        (3, "D", utc_timestamp(9), ""),
    ]
    worklist = list(enumerate("ABCDE"))
    data_dir = write_tables(
        tmp_path,
        school_stats=existing_rows,
        school_pages=pages,
        school_worklist=worklist,
    )
    csv_dir = tmp_path / "out" / "school_stats.csv"
    csv_dir.mkdir(parents=True)
    (csv_dir / "part-0.csv").write_bytes(
        ",".join(SCHOOL_CSV_HEADER).encode() + b"\nA,1.0,,0.5\r\n"
    )

    file_snapshots = []
    for _ in range(2):
        result_df = collection.collect_school_csv(spark, data_dir, f"{tmp_path}/out")
        assert_same_rows(
            result_df,
            [*existing_rows, ("C", 1_000.0, 0.8, 0.5), ("D", None, None, None)],
        )
        file_snapshots.append(
            {file: file.read_bytes() for file in csv_dir.glob("part-*")}
        )
    assert file_snapshots[0] == file_snapshots[1]
