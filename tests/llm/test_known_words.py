import os
from sys import getsizeof

import pytest

from tally.llm.known_words import KnownWords
from tally.llm.packing import WordTokens
from tally.llm.piece_tokens import PieceIndex, read_vocabulary


def test_kept_words_stay_within_their_room_and_frequent_ones_stay():
    known = KnownWords(room=100_000)
    for i in range(2000):
        words = {"often", f"{i:05d}" * 40}  # long words made up for this test
        missing = known.missing(words)
        assert ("often" in missing) == (i == 0)
        known.add(missing, [w.encode() for w in missing])
        assert all(known.newer[w] == w.encode() for w in words)
        kept = [*known.newer.items(), *known.older.items()]
        assert sum(getsizeof(w) + getsizeof(e) for w, e in kept) < 102_000


@pytest.mark.parametrize("kind", ["words", "pieces"])
def test_texts_are_encoded_alike_when_words_are_forgotten(kind):
    folder = os.environ["TOKENIZER_DIR"]
    if kind == "words":
        with open(f"{folder}/word_bpe_49k.json", encoding="utf-8") as f:
            encoder = WordTokens(f.read())
        encode = encoder
    else:
        encoder = PieceIndex(read_vocabulary(f"{folder}/piece_bpe_32k.model"))
        encode = encoder.encode
    texts = [f"the river, {i} boats and été{i % 7}!" for i in range(60)]
    whole = encode(texts)
    encoder.known = KnownWords(room=2000)
    assert [encode([t])[0] for t in texts] == whole
    assert len(encoder.known.newer) + len(encoder.known.older) < 30


def test_all_cases_of_a_word_are_encoded_once(monkeypatch):
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as f:
        encoder = WordTokens(f.read())
    asked, run = [], encoder.letter_run
    monkeypatch.setattr(encoder, "letter_run", lambda letters: asked.append(letters) or run(letters))
    texts = ["River river, RIVER! Été été."]
    assert encoder(texts) == encoder.encode(texts)
    assert sorted(asked) == ["river", "été"]
