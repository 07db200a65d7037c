from tests.llm.corpora import make_documents_df, generate_text, read_rows
from tests.support import assert_same_rows
from tillhouse.llm.line_dedup import UnitSplitter, deduplicate_units
from tillhouse.llm.queries import deduplicate_lines

A, B, C = (generate_text(seed, 12) for seed in range(3))


def test_query_matches_sequential_deduplication_in_id_order(spark, corpus_dir):
    seen, expected = set(), {}
    for doc_id, text in sorted(read_rows(corpus_dir, "documents", "doc_id", "text")):
        removed = set()
        for start, end, dedup_key in UnitSplitter().of(text or ""):
            removed.update(range(start, end) if dedup_key in seen else ())
            seen.add(dedup_key)
        expected[doc_id] = (
            text and "".join(c for i, c in enumerate(text) if i not in removed),
            len(removed),
            removed,
        )
    actual = {
        row.doc_id: (
            row.text,
            row.n_removed,
            {i for start, end in row.removed_spans for i in range(start, end)},
        )
        for row in deduplicate_lines(spark, corpus_dir).collect()
    }
    assert actual == expected and any(n_removed for _, n_removed, _ in actual.values())


def test_deduplicates_lines_with_null_and_duplicate_ids(spark):
    cases = [
        (1, f"Hi.\n{A}\n{B}. {C}.", f"Hi.\n{A}\n{B}. {C}."),
        (1, f"Hi.\n{A}\n{B}. {C}.", f"Hi.\n{A}\n{B}. {C}."),
        (2, f"Hi.\n  {A.upper().replace(' ', chr(160))}\r\nBye", "Bye"),
        (3, f"😀\n{B}.  {C}.", "😀\n"),
        (4, f"{generate_text(9, 10)}\n" * 3, f"{generate_text(9, 10)}\n"),
        (None, A, ""),
        (None, None, None),
        (5, "", ""),
    ]
    for n_partitions in (1, 8):
        docs = make_documents_df(
            spark, [case[:2] for case in cases], clashing=True
        ).repartition(n_partitions)
        assert_same_rows(
            deduplicate_units(docs).select("doc_id", "text"),
            [(i, expected) for i, _, expected in cases],
        )
    assert deduplicate_units(make_documents_df(spark, [])).collect() == []


def test_deduplicates_short_lines_and_documents_but_keeps_blank_lines(spark):
    # The texts and their footer are synthetic.
    cases = [
        (1, f"{A}\n\n \nAll rights reserved.", f"{A}\n\n \nAll rights reserved."),
        (2, f"{B}\n\n \nall  rights RESERVED.\n{C}", f"{B}\n\n \n{C}"),
        (3, "Two words", "Two words"),
        (4, "Two words", ""),
        (5, "x\ny\nx\nz", "x\ny\nz"),
    ]
    for n_partitions in (1, 8):
        docs = make_documents_df(spark, [case[:2] for case in cases]).repartition(
            n_partitions
        )
        assert_same_rows(
            deduplicate_units(docs).select("doc_id", "text"),
            [(i, expected) for i, _, expected in cases],
        )


def test_removes_duplicate_passage_at_any_offset_except_boundary_words(spark):
    passages = [generate_text(seed, 35 + seed) for seed in range(60)]
    contexts = [
        (
            f"😀 {generate_text(100 + n, n % 40)} <{n} ",
            f" {n}> {generate_text(300 + n, n % 30)}",
        )
        for n in range(120)
    ]
    rows = [
        (n, prefix + passages[n % 60] + suffix)
        for n, (prefix, suffix) in enumerate(contexts)
    ]
    for doc_id, text in (
        deduplicate_units(make_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    ):
        prefix, suffix = contexts[doc_id]
        assert text.startswith(prefix) and text.endswith(suffix)
        remaining_text = text[len(prefix) : -len(suffix)]
        assert (
            remaining_text == passages[doc_id]
            if doc_id < 60
            else len(remaining_text.split()) <= 30
        )


def test_deduplicates_paragraphs_with_custom_rank_column(spark):
    rows = [(1, f"{A}\n{B}\n\n{C}", 2), (2, f"{A}\n \n{A} {B}", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, trust int")
    cleaned = (
        deduplicate_units(docs, UnitSplitter("paragraph", run_words=0), rank="trust")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in cleaned] == [C, rows[1][1]]
    assert cleaned[0].removed_spans == [(0, len(A) + len(B) + 3)]
