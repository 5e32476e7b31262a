"""Models by held-out accuracy, tokens by round trips, pages and shards by their laws.

All texts and labels here are made up for the tests."""

import os
import random
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tally.llm.language import identify_languages, learn_languages
from tally.llm.main_text import DEFAULT, blocks, extract_main_text, learn_blocks, main_text, minimum_cut
from tally.llm.packing import pack_documents
from tally.llm.piece_tokens import decode_pieces, piece_tokens
from tally.llm.quality import learn_quality, rate_documents
from tally.llm.queries import document_pieces
from tally.llm.shards import balanced_shards
from tally.llm.toxicity import DECAY, kernel_values, landmark_table, learn_toxicity, score_toxicity
from tally.sources.tables import load_table

ODD = [None, "", " ", "a", "  two  spaces ", "x\ny", "é漢🙂 ß", "it's 1234 <|endoftext|> !!!", "word " * 5000, "a\x1cb"]
SYLLABLES = {"aa": "the and ing tion er ly".split(), "bb": "der und ung keit sch ein".split(), "cc": "que los ción ado mente ar".split()}


def sentence(draw, name, words):
    return " ".join("".join(draw.choices(SYLLABLES[name], k=draw.randint(1, 3))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    draw = random.Random(1)
    rows = [(i, sentence(draw, n, 20), n, "x") for i, n in enumerate(list(SYLLABLES) * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, letters string")
    model = learn_languages(table.filter("doc_id % 4 <> 2"))
    got = {r.doc_id: r for r in identify_languages(table, model).collect()}
    assert all(got[i].lang_pred == n and 0 <= got[i].score <= 1 for i, _, n, _ in rows if i % 4 == 2)
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "12 !"), (3, "z"), (3, "z")], "doc_id long, text string")
    assert sorted((r.doc_id, r.lang_pred == "und") for r in identify_languages(odd, model).collect()) == [(0, True), (1, True), (2, True), (3, False), (3, False)]
    assert identify_languages(odd, learn_languages(table.limit(0))).count() == 5


def test_more_than_64_languages(spark):
    names = [f"l{i:02}" for i in range(70)]
    words = {n: [f"{chr(97 + i % 26)}{chr(97 + i // 26)}{x}" for x in ("qua", "zor", "mip")] for i, n in enumerate(names)}
    table = spark.createDataFrame([(70 * k + i, " ".join(words[n] * 5), n) for k in range(3) for i, n in enumerate(names)], "doc_id long, text string, lang string")
    got = identify_languages(table, learn_languages(table)).join(table, "doc_id").collect()
    assert len(got) == 210 and all(r.lang_pred == r.lang for r in got)


def plain_subsequences(word):
    """Weights of the three-letter subsequences within five places, from the start mark on."""
    word, found = "^" + word, defaultdict(float)
    for a in range(len(word)):
        for c in range(a + 2, min(a + 5, len(word))):
            for b in range(a + 1, c):
                found[word[a] + word[b] + word[c]] += DECAY ** (c - a - 2)
    return found


def test_subsequence_kernel_equals_plain_one():
    words, marks = ["idiot", "a", "iddiot", "banana", "b", "c", "zz"], ["idiot", "x", "ananas"]
    got = kernel_values(words, landmark_table(marks), step=2)
    for i, w in enumerate(words):
        for j, m in enumerate(marks):
            own, other = plain_subsequences(w), plain_subsequences(m)
            length = sum(v * v for v in other.values()) ** 0.5 or 1
            assert abs(got[i, j] - sum(own[k] * v for k, v in other.items()) / length) < 1e-9


def test_toxicity_finds_changed_insults(spark):
    draw = random.Random(2)
    rows = []
    for i in range(400):
        words = sentence(draw, draw.choice(list(SYLLABLES)), 30).split()
        if i % 4 == 0:
            for bad in draw.choices(["zorgwit", "blumpkop", "fizzdrek"], k=2):
                words.insert(draw.randrange(30), bad)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(table.filter("doc_id < 300"))
    got = {r.doc_id: r.score for r in score_toxicity(table, model).collect()}
    assert all((got[i] >= 0.3) == (y == 1) for i, _, y in rows if i >= 300)
    clean = sentence(draw, "aa", 20)
    hidden = [f"{clean} zorrgwit {clean} blumpkkop", f"{clean} z.o.r.g.w.i.t {clean} b l u m p k o p", clean, None, ""]
    scores = [r.score for r in score_toxicity(spark.createDataFrame(list(enumerate(hidden)), "doc_id long, text string"), model).orderBy("doc_id").collect()]
    assert min(scores[:2]) >= 0.3 > max(scores[2:])
    assert score_toxicity(table, learn_toxicity(table.limit(0))).count() == 400


def test_quality_of_held_out_texts(spark):
    draw = random.Random(4)
    rows = []
    for i in range(300):
        text = sentence(draw, "aa", 40)
        if i % 5 == 0:
            text = draw.choice([text.upper().replace(" ", "!! "), " ".join([text.split()[0]] * 40), text.replace(" ", " | ")])
        rows.append((i, text, None if i % 7 == 0 else f"s{i % 3}", "aa", int(i % 5 > 0), 0))
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int, own int")
    got = {r.doc_id: r for r in rate_documents(table, learn_quality(table.filter("doc_id < 200"))).collect()}
    assert np.mean([got[i].good == bool(q) for i, *_, q, _ in rows if i >= 200]) >= 0.97
    assert rate_documents(table.limit(0), learn_quality(table.limit(0))).collect() == []
    assert rate_documents(spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string"), learn_quality(table), levels=()).count() == len(ODD)


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    draw = random.Random(6)
    texts = ODD + [sentence(draw, "bb", draw.randint(1, 900)) for _ in range(150)]
    rows = pack_documents(spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, start int"), path).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
        pieces[r.doc_id].append(r)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        total = sum(r.length for r in own)
        assert total <= 2048 and total & (total - 1) == 0 and len(own) <= 128
    whole = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)


def test_packing_respects_segment_and_loss_limits(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    table = spark.createDataFrame([(i, "the and " * 5, "of " * (i % 9)) for i in range(200)], "doc_id long, text string, prompt string")
    rows = pack_documents(table, path, prompt_column="prompt", tokens=256, segments=4, losses=64).collect()
    count = defaultdict(int)
    for r in rows:
        count[r.sequence_id] += 1
    assert max(count.values()) <= 4
    assert sum(r.length for r in rows) == sum(11 + i % 9 for i in range(200))


def test_pieces_equal_the_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ODD + ["straightforward recommendations", "aaaaaaaaaaaaa =====", "  indent\n    code()", "the" * 50]
    got = piece_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in got:
        text = texts[r.doc_id] or ""
        assert r.ids == model.encode(text)
        assert r.decoded_crc32 == zlib.crc32(text.encode())


def test_ids_decode_as_in_the_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    draw = random.Random(5)
    rows = [[], [0], [1, 0], [35, 35], [1, 233, 190, 2], *[[draw.randrange(draw.choice([300, model.get_piece_size()])) for _ in range(12)] for _ in range(1200)]]
    table = spark.createDataFrame([*enumerate(rows), (-1, None)], "n long, pieces array<int>")
    got = {r.n: r.text for r in decode_pieces(table, path, "pieces", "text").collect()}
    assert got.pop(-1) is None
    assert [got[i] for i in range(len(rows))] == [model.decode(r) for r in rows]


def test_documents_come_with_their_pieces(spark, data_root):
    rows = document_pieces(spark, os.path.join(data_root, "sf0.001")).collect()
    texts = {r.doc_id: r.text for r in load_table(spark, os.path.join(data_root, "sf0.001"), "documents").collect()}
    assert len(rows) == len(texts)
    assert all(len(r.ids) == r.n_tokens and r.decoded == (texts[r.doc_id] or "").replace("▁", " ") for r in rows)


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies.</div><article><h1>A &amp; B</h1><p>First   <b>part</b><br>of it.<p>Second one, with words.</p>
<aside>Read also</aside></article><div id="comments"><p>Nice article, I liked it.</p></div><form>Name <input></form><footer>&copy; me</footer></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(0, "u", PAGE), (1, None, None), (2, "u", ""), (3, "u", "<p"), (3, "u", "<nav>only a menu</nav>")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = sorted((r.page_id, r.text, r.n_chars) for r in extract_main_text(table, learn_blocks(table)).collect())
    text = "A & B\nFirst part of it.\nSecond one, with words."
    assert got[0] == (0, text, len(text)) and got[1:3] == [(1, "", 0), (2, "", 0)] and (3, "", 0) in got


STORY = "<h1>Head</h1><p>First part of the story, with words.</p><p>Second part of it, with more words.</p>"


@pytest.mark.parametrize("page", [
    "<form action=/><nav><a href=/>Home</a></nav><article>{}</article></form>",
    "<form action=/><nav><a href=/>Home</a></nav><div>{}</div></form><div>2020</div>",
    "<div class='layout has-sidebar'><article>{}</article><aside>Read also</aside></div>",
    "<main><div class='post-comments-open'><article>{}</article></div></main>",
    "<article class='post category-social'>{}</article>",
    "<article>{}<section class=comments><article>Nice one, I liked it.</article></section></article>",
    "<div class=dialog><main>{}<div class=ad>Buy this, it is good.</div></main></div>",
    "<aside><article>Another story, cut short.</article></aside><article>{}</article>",
])
def test_wrappers_of_an_article_are_not_boilerplate(page):
    told = {b.text: b.hint for b in blocks(page.format(STORY))}
    story = [told.pop(b.text) for b in blocks(STORY)]
    assert min(story) >= 0 and all(hint == -1 or text == "2020" for text, hint in told.items())


def test_text_after_a_named_inline_element_is_kept():
    page = "<article><p>Before <span class=share><span>Send</span> it</span> and after.</p></article>"
    assert [b.text for b in blocks(page) if b.hint == 1] == ["Before", "and after."]


@pytest.mark.parametrize("page, texts", [
    ("<p>One <svg width='9'/> two</p><p>three</p><svg><text>no</text></svg><p>four</p>", ["One two", "three", "four"]),
    ("<p>One</p><svg/><p>two</p>", ["One", "two"]),
    ("<p>One</p><object data=x><p>two</p>", ["One", "two"]),
    ("<p>One</p><select><p>two</p><select><option>no</select><p>three</p>", ["One", "two", "three"]),
    ("<p>One</p><object><object>no</object>no</object><p>two</p>", ["One", "two"]),
    ("<p>One</p><script src='x'/><p>two</p>", ["One", "two"]),
    ("<p>One</p><script src=/x/>no</script><p>two</p>", ["One", "two"]),
    ("<p>One</p><script>no <p>no</p>", ["One"]),
])
def test_only_what_an_element_holds_is_skipped(page, texts):
    assert [b.text for b in blocks(page)] == texts


def test_text_and_neighbours_can_overrule_the_markup():
    advert = "<div><a href=/shop>Buy shoes at the shop</a></div>"
    page = f"<article><h1><a href=/1>Head</a></h1><p>First part of the story, with <a href=/2>a link</a>.</p>{advert}<ul><li>two eggs</li></ul><div>The last part of it.</div></article>"
    assert main_text(page, DEFAULT).split("\n") == ["Head", "First part of the story, with a link.", "two eggs", "The last part of it."]
    # A sentence that is mostly a link is kept for what stands around it.
    story, source = "<p>A part of the story, with words.</p>", "<p>See <a href=/3>the long report of last year</a> too.</p>"
    assert main_text(f"<article>{source}</article>", DEFAULT) == ""
    assert main_text(f"<article>{story}{source}{story}</article>", DEFAULT).count("\n") == 2


@pytest.mark.parametrize("seed", range(20))
def test_minimum_cut_is_the_best_labelling(seed):
    draw = random.Random(seed)
    gain = [draw.uniform(-2, 2) for _ in range(9)]
    edges = [(a, b, draw.uniform(0, 1.5)) for a in range(9) for b in range(a) if draw.random() < 0.4]

    def cost(chosen):
        return sum(max(g, 0) if not c else max(-g, 0) for g, c in zip(gain, chosen)) + sum(w for a, b, w in edges if chosen[a] != chosen[b])

    best = min(cost([bool(m >> k & 1) for k in range(9)]) for m in range(512))
    assert cost(minimum_cut(gain, edges)) == pytest.approx(best)


def test_shards_are_even_and_keep_copies_together(spark):
    draw = random.Random(8)
    texts = [sentence(draw, "cc", draw.randint(5, 60)) for _ in range(3000)]
    rows = [(i, t, 0) for i, t in enumerate(texts + texts[:300] + [None, "", ""])]
    got = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string, shard int"), shards=7).collect()
    bytes_of, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        text = rows[r.doc_id][1] or ""
        assert (r.size, r.text_crc32, r.grown_shard) == (len(text.encode()) + 16, zlib.crc32(text.encode()), None)
        bytes_of[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[text].add(r.shard)
    assert sorted(bytes_of) == list(range(7)) and max(bytes_of.values()) < 1.03 * min(bytes_of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert balanced_shards(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("copies", [5000, 6000])
def test_shards_are_even_where_a_large_group_is_cut(spark, copies):
    texts = spark.range(20_000).selectExpr("id doc_id", f"if(id < {copies}, repeat('same ', 20), concat(repeat('own ', 23), 10000000 + id)) text")
    sizes = [r["bytes"] for r in balanced_shards(texts, shards=5).groupBy("shard").agg({"size": "sum"}).withColumnRenamed("sum(size)", "bytes").collect()]
    assert len(sizes) == 5 and max(sizes) < 1.05 * min(sizes)


def test_pages_of_unclosed_elements_take_linear_room():
    page = "".join(f"<div>word {i}</section>" for i in range(100_000))
    tracemalloc.start()
    row = blocks(page)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(row) == 100_000 and row[-1].depth == 100_001 and row[-1].shared == 100_000
    assert peak < 200 << 20
