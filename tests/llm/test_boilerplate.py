from __future__ import annotations

from collections import Counter
from urllib.parse import urlsplit

import pyarrow.parquet as pq

from tests.llm.corpus import (
    collect_by_id,
    with_conflicting_columns,
    with_duplicate_and_null_id_rows,
)
from tremorline.llm import queries
from tremorline.llm.boilerplate import (
    drop_boilerplate,
    extract_page_texts,
    extract_visible_text,
)


def test_extracts_only_visible_text():
    html = '<!DOCTYPE html><script>t="</p>"</script><!-- <p>ad -->'
    html += '<P class="a">1 < 2 &amp; <b>bold</b><br> next <style>x'
    assert extract_visible_text(html) == "1 < 2 & bold\nnext"


def test_detects_boilerplate_per_host(spark):
    rows = [
        (n, "https://Shop.example/a", f"<p>menu<p>item {n}" + "<p>offer" * (n < 4))
        for n in range(8)
    ]
    rows += [
        (n, "http://me@news.example:80?q", f"<p>story {n}" + "<p>menu" * 9 * (n == 8))
        for n in range(8, 16)
    ]
    rows += [(n, None if n % 2 else "no address", "menu") for n in range(16, 20)]
    rows += [(20, "//small.example", None), (21, "//small.example", "<p>same" * 50_000)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    actual = collect_by_id(
        drop_boilerplate(
            extract_page_texts(with_duplicate_and_null_id_rows(pages_df, 0, "page_id")),
            max_ratio=0.5,
        ),
        "page_id",
    )
    assert len(actual) == len(rows)
    assert actual[0] == (0, "shop.example", 3, 1, "item 0\noffer")
    assert actual[8][1:4] == ("news.example", 10, 0)
    assert actual[16][1:] == actual[17][1:] == (None, 1, 0, "menu")
    assert actual[20][2:] == (0, 0, "")
    assert actual[21][2:4] == (50_000, 0)


def test_sample_matches_python_reference(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    pages = {
        row["page_id"]: (
            urlsplit(row["url"]).hostname,
            extract_visible_text(row["html"]).split("\n"),
        )
        for row in rows
    }
    page_counts = Counter(host for host, _ in pages.values())
    line_counts = Counter(
        (host, line) for host, lines in pages.values() for line in set(lines)
    )
    actual = collect_by_id(
        queries.pages_without_boilerplate(spark, data_dir), "page_id"
    )
    assert any(row.n_dropped for row in actual.values())
    for page_id, (host, lines) in pages.items():
        expected_lines = [
            line
            for line in lines
            if line_counts[host, line] < 3
            or line_counts[host, line] / page_counts[host] <= 0.02
        ]
        assert actual[page_id] == (
            page_id,
            host,
            len(lines),
            len(lines) - len(expected_lines),
            "\n".join(expected_lines),
        )
