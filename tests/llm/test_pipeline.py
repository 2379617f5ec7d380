"""The corpus pipeline on made-up documents, each planted for one stage."""

from __future__ import annotations

import hashlib
import os
import random

from tokenizers import Tokenizer

import corpus_pipeline


def test_each_stage_drops_what_it_should(spark, workdir):
    draw = random.Random(2)
    vocabulary = {
        lang: ["".join(draw.choices(letters, k=draw.randint(3, 9))) for _ in range(150)]
        for lang, letters in (("en", "aeiothnsrl"), ("de", "üöbgkzwmfu"))
    }
    texts = {i: (lang, " ".join(draw.choices(vocabulary[lang], k=60))) for i, lang in enumerate(["en", "de"] * 30)}
    item = " ".join(draw.choices(vocabulary["en"], k=12))
    planted = {
        100: texts[4],  # an exact copy: the larger id stays
        101: ("de", texts[7][1] + " " + vocabulary["de"][0]),  # a near copy: the smaller id stays
        102: ("en", f"{texts[10][1][::-1]} {item.upper()} 12"),  # holds a benchmark passage
        103: ("en", None), 104: ("de", ""), 105: (None, "12 ½ ..."),  # no language
    }
    rows = [(i, *row, "clash") for i, row in (texts | planted).items()]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, item_id string")
    docs.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, workdir).collect()}
    expected = {i: text for i, (_, text) in (texts | {100: planted[100]}).items() if i != 4}
    assert found.keys() == expected.keys()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in expected.items():
        assert library.decode(found[i].token_ids, skip_special_tokens=False) == text
        assert found[i].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()

    unlabelled = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, workdir).count() == 2
