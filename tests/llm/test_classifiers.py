"""Quality rules, mixing and the trained models, on made-up documents."""

import math
import re
from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from stockwise.llm import toxicity
from stockwise.llm.html_blocks import blocks, made_up_page
from stockwise.llm.html_text import INPUT, Labeller, _vectors, extract_text, train
from stockwise.llm.language import identify_languages, predict
from stockwise.llm.language import train as train_languages
from stockwise.llm.mixing import mix_sources, source_rates
from stockwise.llm.quality import describe_documents, keep_documents, rule_order
from tests.llm.cases import SCHEMA, passage, rows


def test_quality_counts(spark):
    loud = passage(8, 30).upper()
    data = [*rows(), (20, loud, None, None, 0, 0, ""), (21, " | ".join(passage(9, 30).split()), None, None, 0, 0, "")]
    docs = spark.createDataFrame(data, SCHEMA)
    found = {r.doc_id: r for r in describe_documents(docs).collect()}
    for doc, text, *_ in data:
        words = [w.decode() for w in (text or "").encode().split()]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        again = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again))
        assert tuple(found[doc])[1:6] == expected, doc
        assert found[doc].base_failed == (len(words) < 10 or 5 * len(again) > len(words))
    kept = keep_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept} == {1, 5, 6, 7, 8, 9, 12, 13}
    assert describe_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rule_order_follows_rejections_and_cost(spark):
    docs = spark.createDataFrame([(passage(k, 400),) for k in range(300)], "text string")
    rules = {
        "idle": lambda text, words: F.size(words) < 0,
        "slow": lambda text, words: F.size(F.array_distinct(F.transform(words, lambda w: F.sha2(F.repeat(w, 200), 512)))) > 0,
        "quick": lambda text, words: F.size(words) > 0,
    }
    assert rule_order(docs, rules) == ["quick", "slow", "idle"]


def test_mixing_reaches_its_weights(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("same words here").alias("text"),
        F.when(F.col("id") % 3 > 0, "large").when(F.col("id") % 6 > 0, "small").alias("source"), F.lit(1).alias("__copy2"),
    )
    mixed = mix_sources(docs, {"large": 1.0, "small": 3.0}).cache()
    assert mixed.columns == docs.columns
    share = {r.source: r["count"] / 6000 for r in mixed.groupBy("source").count().collect()}
    assert set(share) == {"large", "small"} and abs(share["large"] - 0.25) < 0.03 and abs(share["small"] - 0.75) < 0.06
    copies = Counter(r[0] for r in mixed.where("source = 'small'").groupBy("doc_id").count().select("count").collect())
    assert abs(copies[4] / 1000 - math.exp(-4.5) * 4.5**4 / 24) < 0.05
    ids = [r.doc_id for r in mixed.collect()]
    assert ids == [r.doc_id for r in mix_sources(docs, {"large": 1.0, "small": 3.0}).collect()] and ids != sorted(ids)
    assert mix_sources(spark.createDataFrame(rows(), SCHEMA)).columns == SCHEMA.replace(",", "").split()[::2]
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    assert source_rates(spark.createDataFrame(rows(), SCHEMA)).count() == 2


def test_language_of_held_out_texts(spark):
    letters = {"x": "abcdefgh", "y": "efghijklmn", "z": "абвгде"}
    data = [(k, passage(k, 3 + k % 20, letters["xyz"[k % 3]]), "xyz"[k % 3]) for k in range(600)]
    data += [(1000, None, "x"), (1001, "", "x"), (1002, "12 !?", None), (1003, "b", None), (5, data[5][1], "z")]
    found = identify_languages(spark.createDataFrame(data, "doc_id long, text string, lang string")).collect()
    assert len(found) == len(data)
    truth = {k: lang for k, _, lang in data[:600]}
    held = [r for r in found if r.held_out and r.doc_id in truth]
    assert 100 < len(held) < 200 and np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.95
    assert {r.doc_id: r.lang_pred for r in found if 1000 <= r.doc_id < 1003} == {1000: "und", 1001: "und", 1002: "und"}
    assert all(0 <= r.score <= 1 for r in found)
    empty = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert identify_languages(empty).first().lang_pred == "und"


def test_rare_languages_are_learned(spark):
    data = [(k, passage(k, 20), "common") for k in range(3_000)] + [(k, passage(k, 20, "абвгде"), "rare") for k in range(4)]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string")
    model = train_languages(docs, rows=50)
    assert model.languages == ["common", "rare"] and np.allclose(np.exp(model.log_prior), [3000 / 3004, 4 / 3004])
    unseen = spark.createDataFrame([(1, passage(9_000, 9, "абвгде")), (2, passage(9_001, 9))], "doc_id long, text string")
    assert [r.lang_pred for r in predict(unseen, model).orderBy("doc_id").collect()] == ["rare", "common"]


def test_toxicity_chain(spark):
    """Invented words stand for abuse; harsh texts are all rude as well."""
    data, labels = [], []
    for k in range(900):
        rude, harsh = k % 4 == 0, k % 8 == 0
        data.append((k, f"{passage(k, 40)} {'blargh ' * rude}{'zonkit' * harsh}", "x"))
        if k < 600:
            labels.append((k, int(rude), int(harsh)))
    data += [(1000, None, ""), (1001, "", ""), (3, data[3][1], "")]
    docs = spark.createDataFrame(data, "doc_id long, text string, rude string")
    truth = spark.createDataFrame([*labels, (5, None, 1), (7777, 1, 1)], "doc_id long, rude int, harsh int")
    chain = toxicity.train(docs, truth, ["rude", "harsh"])
    assert len(chain.weights[1]) == len(chain.weights[0]) + 1
    found = toxicity.predict(docs, chain).collect()
    assert len(found) == len(data)
    unseen = [r for r in found if 600 <= r.doc_id < 900]
    assert np.mean([(r.rude, r.harsh) == (r.doc_id % 4 == 0, r.doc_id % 8 == 0) for r in unseen]) > 0.98
    assert not any(r.rude for r in found if r.doc_id in (1000, 1001))
    untrained = toxicity.train(docs, truth.limit(0), ["rude", "harsh"])
    assert not any(r.rude or r.rude_score for r in toxicity.predict(docs, untrained).collect())


def test_slopes_of_the_block_labeller():
    draw, lengths = np.random.default_rng(1), np.array([3, 0, 5, 1])
    model = Labeller()
    model.weights = [w.astype(np.float64) * 3 for w in model.weights]
    x, truth = draw.standard_normal((9, model.weights[0].shape[0])), draw.integers(0, 2, 9)

    def loss():
        p = model.chances(x, lengths)
        return -np.mean(np.log(np.where(truth == 1, p, 1 - p)))

    for slope, weight in zip(model.gradients(x, lengths, truth), model.weights):
        at = tuple(draw.integers(0, n) for n in weight.shape)
        before = weight[at]
        weight[at] = before + 1e-2
        above = loss()
        weight[at] = before - 1e-2
        below = loss()
        weight[at] = before
        assert abs((above - below) / 2e-2 - slope[at]) < 1e-3


def test_block_vectors():
    """Blocks of many pages at once have the vectors that each has alone. Pages made up for the test."""
    draw = Random(3)
    pages = [
        None, "", "<br>", "<p>...</p><p>© 2020, 2020!</p>", "<div><div class='Post a1'>Ünlü &amp; <a>ИМЯ</a> a_b</div>",
        "<p>" + " ".join(f"word{n % 700}" for n in range(2000)), *(made_up_page(draw)[0] for _ in range(20)),
    ]
    found = [block for page in pages for block in blocks(page)]
    vectors = _vectors(found)
    assert vectors.dtype == np.float32 and _vectors([]).shape == (0, INPUT)
    for block, vector in zip(found, vectors, strict=True):
        bucket = lambda name: crc32(name.encode()) % 256
        words = set(re.findall(r"\w+|©", block.text.lower()))
        counts = Counter(bucket(word + mark) for word in words for mark in ("", "+"))
        size, stops = len(block.text), sum(c in ".,;:!?" for c in block.text)
        assert set(np.flatnonzero(vector[:256]).tolist()) == set(map(bucket, block.path)) and vector[:256].max(initial=0) <= 1
        assert np.array_equal(vector[256:512], np.array([counts[k] / (len(words) + 3) ** 0.5 for k in range(256)], np.float32))
        assert np.allclose(vector[512:], [np.log1p(size) / 6, block.linked, min(1, 20 * stops / size), size < 25, 1])


def test_pages_side_by_side_are_labelled_as_alone():
    draw, model = np.random.default_rng(4), Labeller()
    pages = [draw.random((n, INPUT), np.float32) for n in (3, 0, 9, 1, 3)]
    together = model.chances(np.concatenate(pages), np.array([len(p) for p in pages]))
    alone = np.concatenate([model.chances(p, np.array([len(p)])) for p in pages])
    assert np.allclose(together, alone, atol=1e-5)


def test_only_whole_element_names_hide_text():
    """Pages made up for the test."""
    names = ["svg-icon", "title-bar", "select-box", "style-guide", "template:part", "script.x"]
    for name in names:
        for page in (f"<p>Before</p><{name} a='1'>inside</{name}><p>After</p>", f"<p>Before</p><{name}/>inside<p>After</p>"):
            assert [b.text for b in blocks(page)] == ["Before", "inside", "After"], page
    for drawing in ("<svg/>", "<svg />", "<svg class='a > b' width=\"5\"/>", "<SVG\nid=x />", "<svg><path d='M0'/>no</svg>", "<svg a='/'>no</svg>"):
        page = f"<p>Before {drawing}it</p><p>After</p><svg><g/>no</svg><p>End</p>"
        assert [b.text for b in blocks(page)] == ["Before it", "After", "End"], page
    hidden = "<script/>no</script><title>no</title><select\nid=a>no</select><style>no</style>"
    assert [b.text for b in blocks(f"<p>Before</p>{hidden}<p>After</p>")] == ["Before", "After"]


def test_tables_stay_and_forms_and_notices_go(spark):
    """Pages made up for the test, unlike those that the labeller learns from."""
    line = "the river ran past old mills and quiet farms while people worked there."
    first, second = f"{line} {line} {line}", f"{line} {line}"
    table = "<table><caption>Beds by year</caption><tr><th>Year</th><th>Beds</th></tr><tr><td>2019</td><td>120</td></tr></table>"
    form = "<form action=/s><label>E-mail</label><input name=e><button>Subscribe</button></form>"
    late = f"<div>{line} {line} We use cookies on this site. Accept all</div>"
    pages = [
        (1, f"<nav><a href=/>Home</a></nav><article><h1>Hospitals</h1><p>{first}</p>{table}<p>{second}</p></article><footer>Copyright</footer>"),
        (2, f"<article><h1>Hospitals</h1><p>{first}</p>{form}<p>{second}</p></article>"),
        (3, f"<article><h1>Hospitals</h1><p>{first}</p><p>{second}</p></article>{late}"),
        (4, f"<article>{f'<p>{first}</p>' * 20_000}</article>"),
    ]
    docs = spark.createDataFrame(pages, "page_id long, html string").selectExpr("*", "'' AS url", "1 AS text")
    texts = {r.page_id: r.text.split("\n\n") for r in extract_text(docs).collect()}
    assert texts[1] == ["Hospitals", first, "Beds by year", "Year", "Beds", "2019", "120", second]
    assert texts[2] == texts[3] == ["Hospitals", first, second]
    assert texts[4] == [first] * 20_000


def test_page_texts(spark):
    """Pages made up for the test."""
    model = train()
    draw = Random(99)
    for _ in range(200):
        html, truth = made_up_page(draw)
        assert len(blocks(html)) == len(truth)
    story = "<p>The first part of it, quite long &amp; <b>bold</b>.</p>\n<p>The  second\tpart,<br>with more words in it.</p>"
    pages = [
        (1, f"<nav><li><a href='/'>Home</a></li></nav><article><h1>A title</h1>{story}</article><footer>Imprint</footer>"),
        (2, f"<div class='menu'><a href=x>News</a></div><div id=content>{story}<script>var x = '<p>no</p>';</script></div><div class=comments><p>I like it</p></div>"),
        (3, None), (4, ""), (5, "<div><p"), (1, "<article><p>Twice the same number here.</p><!-- cut off"),
    ]
    data = spark.createDataFrame([(i, "u", h, "t") for i, h in pages], "page_id long, url string, html string, text string")
    found = extract_text(data, model).collect()
    body = "The first part of it, quite long & bold.\n\nThe second part, with more words in it."
    assert [r.text for r in found] == [f"A title\n\n{body}", body, "", "", "", "Twice the same number here."]
    assert all(r.n_chars == len(r.text) for r in found)
    assert extract_text(data.limit(0), model).count() == 0
