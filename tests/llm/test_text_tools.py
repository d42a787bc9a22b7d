"""Text kernels, tokenizer, tagger and page extraction against plain Python versions."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import tiktoken

from fleetlake.llm import bpe, html, ngrams, personal, text

ODD = ["", None, " ", "a", " a  b ", "A\n\nb\tc", "é ü x", "one two three four five six", "\r\n"]


def test_words_and_fingerprints():
    column = pa.array(ODD * 3)
    found, marks = [], {}
    for part in text.slices(column, 10):
        words = text.words(part)
        data = part.data.tobytes()
        own = [data[a:b] for a, b in zip(words.start, words.end)]
        found += own
        for word, mark in zip(own, text.fingerprints(part, words, fold_case=True)):
            assert marks.setdefault(word.lower(), mark) == mark
    assert found == [w for t in column.to_pylist() for w in (t or "").encode().split()]
    assert len(set(marks.values())) == len(marks)


def test_encoding_equals_merging_by_rank_and_decodes_back():
    known = bpe.encoder(None)
    ranks = {token: rank for rank, token in enumerate(bpe.read_ranks())}
    other = tiktoken.Encoding("own", pat_str=bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    parts = ["a", "b", "aa", " ", "  ", "\n", "é", "1", "'s", "the", "ing", "$", "漢", "🎉", "\t", " \n", "<|endoftext|>"]
    texts = ["", "a" * 5000] + ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(3000)]
    packed = [known.encode(t) for t in texts]
    assert [np.frombuffer(p, "<u4").tolist() for p in packed] == [other.encode_ordinary(t) for t in texts]
    assert bpe.decode_ids(pa.array(packed, pa.binary())).to_pylist() == [t.encode() for t in texts]


def test_fixed_forms_equal_plain_patterns():
    """The numbers and addresses are made up for the test."""
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    digits = lambda s: re.sub("[^0-9]", "", s)

    def plain(t: str) -> list[tuple[int, int, int]]:
        out = [(m.start(), 0, m.end()) for m in email.finditer(t)]
        out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", t) if max(map(int, m[0].split("."))) < 256]
        out += [(m.start(), 2, m.end()) for m in personal.CARD.finditer(t) if 14 <= len(digits(m[0])) <= 19 and personal.luhn(digits(m[0]))]
        return sorted(out + [(m.start(), 3, m.end()) for m in personal.PHONE.finditer(t) if 10 <= len(digits(m[0])) <= 15])

    draw = random.Random(4)
    parts = ["a", "@", "@", "b.", "com", "1", "23", "256", ".", ".", "-", "+", "+1", " ", "(", ")", "4111111111111111", "é", "555"]
    for _ in range(5000):
        t = "".join(draw.choices(parts, k=draw.randint(0, 18)))
        assert personal.pattern_spans(t) == plain(t)


def test_tagger_learns_unseen_examples():
    tagger = personal.train_tagger()
    texts, tags = personal.examples(500, seed=99)
    right = tagger.decode(texts) == tags
    assert right[tags == 0].mean() > 0.97 and right[tags == 1].mean() > 0.9 and right[tags == 4].mean() > 0.9


def test_ngram_probabilities_sum_to_one():
    data = np.frombuffer(b"the cat sat on the mat. the dog ate the hat.", np.uint8)
    codes, counts = np.unique(ngrams.grams(data, np.array([0, len(data)])), return_counts=True)
    model = ngrams.fit(codes, counts)
    for context in (codes[5] >> ngrams.BITS, np.uint32(12345)):
        following = (np.uint32(context) << np.uint32(ngrams.BITS)) + np.arange(64, dtype=np.uint32)
        assert abs(np.exp(ngrams.score(model, following)).sum() - 1) < 0.02


def test_page_regions_and_references():
    tree = html.grow(list(html.LABELLED))
    page = """<body><header><h2>Site</h2></header><nav><a href=/>Home</a></nav><main><div class="notice">Cookies!</div>
    <article><h1>T &amp; t</h1><p title="a>b">One <b>tw</b>o<p>Short.<ul><li><a href=x>all linked</a></ul></article>
    <section id="comments"><p>I like this very long comment with a lot of words in it, you know what I mean.</p></section></main>
    <form><label>Name</label></form><script>if(a<b)"</p>"</script><footer>&copy; me</footer>"""
    assert html.main_text(page, tree) == "T & t One two Short. all linked"
    assert html.main_text("", tree) == html.main_text("<script>x", tree) == html.main_text("<!-- x", tree) == ""


def test_regions_decide_before_words_and_links():
    tree = html.grow(list(html.LABELLED))
    sizes, shares = (0.0, 1.0, 5.0, 20.0, 80.0), (0.0, 0.3, 0.7, 1.0)
    for row in itertools.product(sizes[1:], shares, sizes, shares, sizes, shares):
        assert html.is_text(tree, (*row, 1.0)) and not html.is_text(tree, (*row, -1.0))


def test_neighbours_decide_where_no_region_is_known():
    tree = html.grow(list(html.LABELLED))
    menu = "<div><a href=a>Home</a></div><div><a href=b>News</a></div>"
    long = "This paragraph has more than enough words in it to be told from the labels and buttons around it."
    assert html.main_text(f"{menu}<h1>A heading</h1><p>{long}</p><p>Yes.</p><p>{long}</p>{menu}", tree) == f"A heading {long} Yes. {long}"
    assert html.main_text(f"<p>{long}</p>{menu}<p>Yes.</p>{menu}", tree) == long
    assert html.main_text("<body><p>Hello there.</p></body>", tree) == "Hello there."
    assert html.main_text(f"{menu}<h1>Notice</h1><p>Closed today.</p>", tree) == "Notice Closed today."


def test_wrappers_around_the_whole_page_keep_its_text():
    tree = html.grow(list(html.LABELLED))
    long = "This paragraph has more than enough words in it to be told from the labels and buttons around it."
    for wrapper in ("form id=aspnetForm", "div class='has-sidebar'", "div class='content-sidebar-wrap'", "div class=modal"):
        name = wrapper.split()[0]
        page = f"<body><{wrapper}><nav><a href=/>Home</a></nav>{{}}<div class=footer>Imprint</div></{name}></body>"
        assert html.main_text(page.format(f"<article><h1>Title</h1><p>{long}</p></article>"), tree) == f"Title {long}"
        if wrapper != "div class=modal":
            assert html.main_text(page.format(f"<p>{long}</p><p>{long}</p><label>Name</label>"), tree) == f"{long} {long}"
    comments = f"<main><p>{long}</p></main><div id=comments><article><p>{long}</p></article></div>"
    assert html.main_text(comments, tree) == long


def test_numbers_in_other_scripts_are_no_addresses():
    """Superscripts and digits of other scripts, in random and in fixed texts made up for this test."""
    draw = random.Random(6)
    texts = ["".join(draw.choices("0123456789. ²³٣+-", k=80)) for _ in range(500)]
    texts += ["1.2.3.²", "٣.1.2.3", "1.2.3.4²", ".".join(["1", "2", "3", "9" * 1200 + "1"]), "1.2.3." + "0" * 1200 + "7"]
    tagger = personal.train_tagger()
    found = [(known, more) for part in text.slices(pa.array(texts)) for _, known, more in personal.find_spans(part, tagger)]
    ips = [[span for span in known if span[1] == 1] for known, _ in found[-5:]]
    assert ips == [[], [], [(0, 1, 7)], [], [(0, 1, 1207)]]


def test_tagger_finds_numbers_without_country_code():
    texts = [f"Call {n} after noon." for n in ("555-123-4567", "212-867-5309", "(555) 010-2233")]  # made up
    texts += ["On 2024-05-17 it cost 1.234 or 12-34.", "See pages 100-200 and 3000."]
    tagger = personal.train_tagger()
    more = [more for part in text.slices(pa.array(texts)) for *_, more in personal.find_spans(part, tagger)]
    assert [[(whole[a:b], kind) for a, kind, b in spans] for whole, spans in zip(texts, more)] == [
        [("555-123-4567", 3)], [("212-867-5309", 3)], [("(555) 010-2233", 3)], [], [],
    ]
