"""Lines are removed once they appear on enough distinct sites, regardless of sketch precision."""

import corpus_pipeline
from tests.llm.support import WORD_PATTERN, collect_by_id, documents, random_text
from tests.support.compare import read_table
from tests.support.frames import collect_tuples
from tickerfold.llm import queries
from tickerfold.llm.line_dedup import remove_boilerplate, find_cross_site_lines
from tickerfold.llm.lines import build_line_table


def test_removal_depends_only_on_distinct_site_count(spark):
    docs = documents(
        spark,
        {"source": "a", "text": "Share this\nown words\n\nmenu\nShare this"},
        {"source": "b", "text": " Share \t this\r\nmenu\n"},
        {"source": None, "text": "Share this"},
        {"source": None, "text": "share this\n"},
        {"source": "c", "text": None},
        *[{"source": "a", "text": "menu"}] * 5,
    )
    assert collect_by_id(
        remove_boilerplate(docs, min_sites=3),
        "text",
        "n_lines_removed",
        "n_words_removed",
    ) == {
        0: ("own words\n\nmenu", 2, 4),
        1: ("menu\n", 1, 2),
        2: ("", 1, 2),
        3: ("share this\n", 0, 0),
        4: (None, 0, 0),
    } | dict.fromkeys(
        range(5, 10), ("menu", 0, 0)
    )


def test_keep_first_preserves_lines_in_first_document(spark):
    docs = documents(
        spark, *({"source": site, "text": f"wire story\n{site}"} for site in "abc")
    )
    assert collect_by_id(remove_boilerplate(docs, 3, keep_first=True), "text") == {
        0: "wire story\na",
        1: "b",
        2: "c",
    }


def test_removes_passage_when_copies_are_skewed_to_one_site(spark, tmp_path):
    passage = random_text("passage", 60)
    sites = "a" * 7 + "bcdefgh" * 2
    unique_texts = {n: random_text(n, 30) for n in range(len(sites))}
    docs = documents(
        spark,
        *(
            {"source": site, "text": f"{unique_texts[n]}\n{passage}"}
            for n, site in enumerate(sites)
        ),
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        collect_by_id(queries.texts_without_boilerplate(spark, str(tmp_path)), "text")
        == unique_texts
    )
    assert collect_by_id(
        corpus_pipeline.drop_boilerplate(spark, docs, str(tmp_path)), "text"
    ) == unique_texts | {0: f"{unique_texts[0]}\n{passage}"}


def test_higher_site_threshold_applies_only_to_one_or_two_word_lines(spark, tmp_path):
    site_counts = {
        "one copied story": 3,
        "All rights reserved.": 4,
        "Thank you.": 9,
        "Share this": 10,
    }
    pages = [
        "\n".join(line for line, n_sites in site_counts.items() if site < n_sites)
        for site in range(10)
    ]
    pages = [f"{random_text(n, 30)}\n{page}" for n, page in enumerate(pages)]
    docs = documents(
        spark, *({"source": f"site{n}", "text": page} for n, page in enumerate(pages))
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = f"{random_text(1, 30)}\none copied story\nThank you."
    assert (
        collect_by_id(queries.texts_without_boilerplate(spark, str(tmp_path)), "text")[
            1
        ]
        == expected
    )
    assert (
        collect_by_id(
            corpus_pipeline.drop_boilerplate(spark, docs, str(tmp_path)), "text"
        )[1]
        == expected
    )


def test_rows_with_duplicate_ids_are_cleaned_independently(spark):
    rows = [("a", "ad\nx"), ("a", "ad\nx"), ("b", "y\nad")]
    docs = documents(
        spark, *({"doc_id": None, "source": site, "text": text} for site, text in rows)
    )
    assert sorted(
        collect_tuples(remove_boilerplate(docs, 2), "text", "n_lines_removed")
    ) == [("x", 1), ("x", 1), ("y", 1)]


def test_falls_back_to_exact_counts_when_sketches_are_inconclusive(spark):
    site_counts = [3, *range(280, 321), 3000]
    pages = (
        "\n".join(f"on {n} sites" for n in site_counts if site < n)
        for site in range(3000)
    )
    lines = build_line_table(
        documents(
            spark,
            *({"source": f"site{n}", "text": page} for n, page in enumerate(pages)),
        )
    )
    actual = sorted(
        collect_tuples(
            find_cross_site_lines(lines, 300, sketch_bits=7), "n_sites", "is_exact"
        )
    )
    assert actual[:-1] == [(n, True) for n in range(300, 321)]
    assert not actual[-1][1] and 2000 < actual[-1][0] < 4000


def test_corpus_results_match_set_based_reference(spark, corpus_dir):
    rows = read_table(corpus_dir, "documents")
    sites_by_line = {}
    for row in rows:
        for line in row["text"].split("\n"):
            sites_by_line.setdefault(tuple(WORD_PATTERN.findall(line)), set()).add(
                row["source"]
            )

    def clean_text(text):
        lines = [(line, tuple(WORD_PATTERN.findall(line))) for line in text.split("\n")]
        removed = [
            words
            for _, words in lines
            if words and len(sites_by_line[words]) >= (4 if len(words) > 2 else 10)
        ]
        return (
            "\n".join(line for line, words in lines if words not in removed),
            len(removed),
            sum(map(len, removed)),
        )

    actual = collect_by_id(
        queries.texts_without_boilerplate(spark, corpus_dir),
        "text",
        "n_lines_removed",
        "n_words_removed",
    )
    assert actual == {row["doc_id"]: clean_text(row["text"]) for row in rows}
