from slatewise.llm import passages
from tests.llm.test_passages import get_covered_words, make_unique_words


def make_texts_with_shared_prefix(count):
    """Build texts with synthetic typos so that any two share seeds only in their first ten words."""
    typo_positions = range(10, 50, 4)
    return {
        n: [
            f"typo{n}-{pos}" if pos in typo_positions else f"told{pos}"
            for pos in range(50)
        ]
        for n in range(count)
    }


def test_passages_do_not_depend_on_the_number_of_shuffle_rounds(documents, monkeypatch):
    docs = documents(
        [
            (n, " ".join(words), None)
            for n, words in make_texts_with_shared_prefix(13).items()
        ]
    )
    monkeypatch.setattr(passages, "_GROUP_CONTEXTS", 2)
    single_round_rows = sorted(passages.find_passages(docs).collect())
    assert {(row.doc_id, row.start, row.end) for row in single_round_rows} == {
        (n, 0, 50) for n in range(1, 13)
    }

    original_compare, calls = passages._compare, []
    monkeypatch.setattr(
        passages,
        "_compare",
        lambda *args: calls.append(args) or original_compare(*args),
    )
    monkeypatch.setattr(passages, "_SHUFFLE_FLOOR_BYTES", 0)
    assert sorted(passages.find_passages(docs).collect()) == single_round_rows
    assert len(calls) > 2


def test_documents_sharing_only_boilerplate_are_pruned_before_the_context_shuffle(
    documents, monkeypatch
):
    original_compare = passages._compare
    shuffled_doc_ids = set()

    def compare_spy(members, *args):
        shuffled_doc_ids.update(
            row.doc_id for row in members.select("doc_id").collect()
        )
        return original_compare(members, *args)

    monkeypatch.setattr(passages, "_compare", compare_spy)
    texts = {
        n: make_unique_words(f"a{n}-", 60)
        + make_unique_words("told", 10)
        + make_unique_words(f"b{n}-", 60)
        for n in range(-200, 0)
    }
    assert get_covered_words(documents, texts | make_texts_with_shared_prefix(2)) == {
        1: set(range(50))
    }
    assert len(shuffled_doc_ids) < 10
