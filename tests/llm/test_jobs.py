"""The corpus jobs over a small made-up table, against plain Python."""

import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from rowtide.llm import jobs
from tests.llm.test_packing import FOLDER
from tests.llm.test_ranked_search import brute_force as ranked
from tests.llm.test_simhash import brute_force as fingerprint
from tests.llm.test_substring_dedup import brute_force as deduplicated

SHARED = " ".join(f"shared{k}" for k in range(70))
TEXTS = {1: None, 2: "", 3: "One line.\nOne line.\n# two * three", 4: f"{SHARED} end", 5: f"start {SHARED}", 6: f"{SHARED} end", 7: "one two " * 60,
         8: "token=abcdefghijkl AKIA" + "B" * 16 + " é " + "0f" * 9, 9: "insult " * 3 + "é ü. a b c"}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", len(t or "")) for i, t in TEXTS.items()]
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    write(rows, "doc_id long, text string, lang string, source string, n_chars long", "documents")
    write([(i, i % 2, int(i == 9)) for i in TEXTS], "doc_id long, quality int, toxic int", "labels")
    write([(1, "one two three"), (2, "shared3 shared4 É")], "item_id long, text string", "benchmark")
    return root


def by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_secrets(spark, root):
    found = by_id(jobs.secrets(spark, root))
    spans = "assign:0:18,access:19:39,hex:42:60"
    assert found[8] == (1, 1, 1, sha256(spans.encode()).hexdigest(), spans)
    assert len(found) == len(TEXTS) and found[1] == found[2] == (0, 0, 0, sha256(b"").hexdigest(), "")


def test_repetition(spark, root):
    for i, (n, chars, symbols, lines, repeats, failed, *_) in by_id(jobs.repetition_verdicts(spark, root)).items():
        text = TEXTS[i] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        covered = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(3)}
        filled = [x for x in text.split("\n") if x.split()]
        assert (n, chars, symbols, lines, repeats) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", "".join(w))),
                                                        len(filled) - len(set(filled)), len(covered))
        assert failed == (n < 50 or 100 * repeats > 50 * n)


def test_near_duplicates_and_repeats(spark, root):
    groups = by_id(jobs.near_duplicate_groups(spark, root))
    assert {i: g[0] for i, g in groups.items()} == {i: f"{fingerprint(t):016x}" for i, t in TEXTS.items()}
    kept = by_id(jobs.repeated_passages_removed(spark, root))
    assert kept == {i: (n, gone, sha256(k.encode()).hexdigest()) for i, (n, gone, k) in deduplicated(TEXTS.items(), 50).items()}
    similar = by_id(jobs.similar_document_groups(spark, root))
    assert similar[4][1:] == (4, True) and similar[5][1:] == (4, False) and similar[6] == (67, 4, False) and similar[1] == (0, 1, True)


def test_packing(spark, root):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    pieces = jobs.packed_sequences(spark, root).collect()
    for i, text in TEXTS.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert sum(p.length for p in own) == len(ids) == own[0].doc_tokens
        assert all(p.ids_crc32 == crc32(ids[p.start:p.start + p.length].tobytes()) for p in own)


def test_search(spark, root):
    found = sorted(map(tuple, jobs.documents_like_benchmark_items(spark, root).collect()))
    assert found == ranked(TEXTS.items(), [(1, "one two three"), (2, "shared3 shared4 É")], 20) and found


def test_models_hold_documents_out(spark, root):
    for job, of, rest, threshold in ((jobs.quality_scores, 5, 0, 0.3), (jobs.toxicity_scores, 5, 0, 0.5)):
        for i, (held_out, score, predicted) in by_id(job(spark, root)).items():
            assert held_out == (crc32(str(i).encode()) % of == rest) and predicted == int(score >= threshold)
    languages = by_id(jobs.languages(spark, root))
    assert {i: x[0] for i, x in languages.items()} == {i: crc32(str(i).encode()) % 4 == 2 for i in TEXTS}
