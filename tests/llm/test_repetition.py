import random

import pytest

from loanlens.llm.repetition import collapse_repetition


def by_hand(words, repeats, least):
    """(number of words, runs, collapsed text), trying every period at every place."""
    runs = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - start
            smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if stop > start and length >= max(least, repeats * period) and not smaller:
                runs.append((start, length, period))
            start = stop + 1
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return len(words), sorted(runs), " ".join(w for i, w in enumerate(words) if i not in dropped)


def found(docs, **options):
    return {r.doc_id: (r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in collapse_repetition(docs, **options).collect()}


@pytest.mark.parametrize("repeats,least", [(4, 6), (2, 2), (3, 5)])
def test_runs_equal_those_found_by_trying_every_period(documents, repeats, least):
    draw = random.Random(repeats)
    texts = {}
    for i in range(600):
        words = [f"w{draw.randrange(draw.choice([1, 2, 3, 6]))}" for _ in range(draw.randrange(60))]
        if i % 3 == 0 and len(words) > 8:
            at, period = draw.randrange(len(words) // 2), draw.randrange(1, 7)
            words[at:] = [words[at + (k - at) % period] for k in range(at, len(words))]
        texts[i] = words
    got = found(documents(*((i, " ".join(w)) for i, w in texts.items())), repeats=repeats, least=least)
    assert got == {i: by_hand(w, repeats, least) for i, w in texts.items()}


def test_odd_texts(documents):
    docs = documents((1, None), (2, ""), (3, " \t\n "), (4, "é\x1cé  é\x1cé " * 6), (5, "a\u00a0b"))
    assert found(docs) == {
        1: (0, [], ""), 2: (0, [], ""), 3: (0, [], ""), 4: (12, [(0, 12, 1)], "é\x1cé"), 5: (1, [], "a\u00a0b"),
    }


def test_a_very_long_text_and_repeated_rows(documents, prose):
    page = prose(3, 5000).split()
    words = ["start", *page * 4, "end"]
    rows = collapse_repetition(documents(*[(None, " ".join(words))] * 2)).collect()
    assert len(rows) == 2
    for row in rows:
        assert (1, 20_000, 5000) in [tuple(r) for r in row.runs]
        assert row.n_words == 20_002


def test_an_empty_table(documents, spark):
    assert collapse_repetition(spark.createDataFrame([], "doc_id long, text string")).count() == 0
