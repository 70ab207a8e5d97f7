"""Each text operator on small made-up rows, against a plain statement of its rule."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from workledger.llm import (
    byte_bpe, chat, decontamination, grammar_store, ngram_join, partial_matching, personal_data, quality_model,
    quality_rules, queries, substring_dedup)
from workledger.llm.texts import new_folder

SCHEMA = "doc_id long, text string, block string, score string"  # the last two clash with names used inside
VOCABULARY = "word_bpe_49k.json"
words_of = re.compile("[^\x20\x09-\x0d]+").findall


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    """Random words with a shared passage, near copies and odd rows (made up)."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=40))
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(5, 120)))) for i in range(40)]
    rows += [(40 + i, f"{rows[i][1]} {passage} end") for i in range(10)]
    for i in range(8):
        copy = rows[45][1].split()
        copy[i * 3] = "changed"
        rows.append((60 + i, " ".join(copy)))
    rows += [(80, None), (81, ""), (82, " \n\t"), (83, "one"), (84, "<|im_end|> it's  1,000 €"), (3, rows[3][1]), (85, "x" * 3000)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "b", "s") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_byte_bpe_chunks_give_the_ids_of_whole_texts(spark, docs, texts, nothing):
    ranks = byte_bpe.rank_file(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    whole = byte_bpe.encoder(ranks.value)
    back = byte_bpe.decode(byte_bpe.encode(docs, ranks, chunk=50, overlap=12), ranks).collect()
    found = Counter((r.doc_id, bytes(r.ids), bytes(r.decoded).decode()) for r in back)
    assert found == Counter((i, np.array(whole.encode_ordinary(t or ""), "<u4").tobytes(), t or "") for i, t in texts)
    assert byte_bpe.encode(nothing, ranks).count() == 0


def test_token_store_reads_back_every_text(spark, docs, texts, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY))
    tokenizer.encode_special_tokens = True
    path, start, want = new_folder(spark, "test"), 0, []
    grammar_store.write_store(docs, tokenizer_file(VOCABULARY), path, block_tokens=500)
    for i, t in sorted(texts, key=lambda r: (r[0], r[1] or "")):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, grammar_store.END]
        want.append((i, start, ids))
        start += len(ids)
    rows = grammar_store.read_store(spark, path).orderBy("start").collect()
    assert [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows] == want
    grammar_store.write_store(nothing, tokenizer_file(VOCABULARY), empty := new_folder(spark, "test"))
    assert grammar_store.read_store(spark, empty).count() == 0


def test_grammar_gives_any_range_of_ids():
    ids = np.random.default_rng(1).integers(0, 6, 5000).astype(np.uint32)
    rules, lengths, symbols = grammar_store.replace_pairs(ids, 10)
    assert len(symbols) < len(ids) and len(rules)
    block = {"symbols": symbols.tobytes(), "rule_lengths": lengths.tobytes(), "rules": rules.tobytes(), "first_rule": 10}
    for start, stop in ((0, 5000), (17, 18), (1234, 2345), (5, 5), (4990, 5000)):
        assert grammar_store.token_range(block, start, stop).tolist() == ids[start:stop].tolist()


def test_grammar_shortens_long_repeats():
    rules, lengths, symbols = grammar_store.replace_pairs(np.tile(np.arange(1000, dtype=np.uint32), 64), 1000)
    assert len(symbols) <= 64 and lengths.max() >= 1000
    assert grammar_store.expand(symbols, 1000, rules).tolist() == [*range(1000)] * 64


def test_passages_that_occur_earlier_go(docs, texts, nothing):
    seen, want = set(), []
    for i, t in sorted(texts, key=lambda r: (r[0], r[1] or "")):
        words, gone = words_of(t or ""), set()
        for j in range(len(words) - 19):
            if (window := tuple(words[j:j + 20])) in seen:
                gone.update(range(j, j + 20))
            seen.add(window)
        want.append((i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    rows = substring_dedup.remove_repeats(docs, block_bytes=2000).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, bytes(r.kept).decode()) for r in rows) == sorted(want)
    assert substring_dedup.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize(("size", "percent", "cell"), [(3, 90, 4096), (5, 80, 3)])
def test_near_copies_are_the_components_of_all_pairs(docs, texts, nothing, size, percent, cell):
    sets = []
    for _, t in texts:
        words = words_of((t or "").lower())
        k = min(size, len(words))
        sets.append({tuple(words[j:j + k]) for j in range(len(words) - k + 1)} if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    want = [(i, len(s), min(j for (j, _), h in zip(texts, group, strict=True) if h == g))
            for (i, _), s, g in zip(texts, sets, group, strict=True)]
    rows = ngram_join.near_copies(docs, size, percent, cell).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == sorted(want)
    assert ngram_join.near_copies(nothing, size, percent).count() == 0


def test_benchmark_items_are_found_wherever_they_occur(spark, docs, texts):
    items = [(1, " ".join(texts[41][1].split()[-30:-5])), (2, texts[5][1]), (3, "changed"), (4, None), (5, "not there")]
    fold = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    want = []
    for i, t in texts:
        words, hit, names = fold.findall((t or "").lower()), set(), set()
        for name, item in items:
            own = fold.findall((item or "").lower())
            k = min(13, len(own))
            windows = {tuple(own[j:j + k]) for j in range(len(own) - k + 1)} if own else set()
            for j in range(len(words) - k + 1):
                if tuple(words[j:j + k]) in windows:
                    hit.update(range(j, j + k))
                    names.add(name)
        want.append((i, len(words), len(hit), sorted(names)))
    rows = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in rows) == sorted(want)


def test_byte_model_is_a_distribution_and_counts_tokens(docs, texts, nothing):
    seen = {b" a": {98: 3, 32: 1}, b"a": {98: 4, 32: 2, 99: 1}, b"": {97: 5, 98: 5, 32: 4, 10: 1}}
    after = [s for s in range(256) if not 9 <= s <= 13 and not 65 <= s <= 90]
    assert sum(10 ** p for p in partial_matching.distribution(b" a", after, seen)) == pytest.approx(1)
    rows = partial_matching.score(docs, F.col("doc_id") % 5 == 1, block_bytes=2000).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in rows) == sorted((i, len(words_of(t or "")) + 1) for i, t in texts)
    assert all(r.score < 0 and r.base_score < 0 for r in rows)
    assert partial_matching.score(nothing, F.lit(False)).count() == 0


def test_byte_model_predicts_across_blanks(spark):
    # Made-up texts: each word tells the next one, which shuffled words don't.
    rows = [(i, "ab cd ef " * 9) for i in range(6)] + [(6, "ef ab  cd"), (7, "cd ab ef"), (8, None), (9, "zz Ab")]
    order, seen, want = 5, {}, {}
    lines = {i: b" " * order + b"".join(w.encode() + b" " for w in (t or "").lower().split()) + b"\n" for i, t in rows}
    for i, line in lines.items():
        for at in range(order, len(line) if i < 6 else 0):
            for size in range(order + 1):
                counts = seen.setdefault(line[at - size:at], Counter())
                counts[line[at]] += 1
    for i, line in lines.items():
        want[i] = sum(partial_matching.distribution(line[at - order:at], [line[at]], seen)[0] for at in range(order, len(line)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.score for r in partial_matching.score(docs, F.col("doc_id") > 5, order, block_bytes=100).collect()}
    assert found == pytest.approx(want)
    assert found[6] > found[7] + 1


def test_quality_model_learns_from_labels_and_rates_other_texts(spark, nothing):
    rng = random.Random(3)
    rows = [(i, " ".join("".join(rng.choices("abcdef", k=5)) + ("###" if i % 3 == 0 else "") for _ in range(60)), "b", "s") for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, "b", "s")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    model = quality_model.train(docs, labels, F.col("doc_id") < 200)
    rated = {r.doc_id: r.quality_score for r in quality_model.score(docs, model).collect()}
    assert all((rated[i] > 0.5) == (i % 3 > 0) for i in range(200, 300)) and 0 <= rated[900] <= 1
    assert quality_model.score(nothing, quality_model.train(nothing, labels, F.lit(True))).count() == 0


def test_texts_full_of_symbols_are_rejected(spark, nothing):
    rng = random.Random(5)
    rows = [(i, " ".join("".join(rng.choices("abcdef", k=6)) + ("#$" if i % 10 == 0 else "") for _ in range(80)), "b", "s") for i in range(200)]
    verdicts = {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame([*rows, (900, None, "b", "s")], SCHEMA)).collect()}
    assert all(verdicts[i] == (i % 10 > 0) for i in range(200)) and verdicts[900] is False
    assert quality_rules.judge(nothing).count() == 0


def cast_votes(*objecting: str) -> list[int]:
    return [-1 if rule in objecting else 1 for rule in quality_rules.RULES]


@pytest.mark.parametrize("size", [1, 1000, 10 ** 7])
@pytest.mark.parametrize("rule", quality_rules.RULES)
def test_a_rule_that_objects_alone_is_outvoted_whatever_its_share(rule, size):
    # Made-up votes: one rule alone objects to a growing share of the texts, two others agree on a few bad ones.
    votes = np.array([cast_votes(), cast_votes(rule), cast_votes("symbols", "word_ends"), cast_votes("capitals", "marks")])
    good = np.array([quality_rules.weigh(votes, np.array([95.0 - share, share, 3, 2]) * size)
                     for share in (1, 2, 5, 10, 19, 20, 21, 35, 50)])
    assert (good[:, :2] > 0.5).all() and (good[:, 2:] < 0.5).all()
    assert np.abs(np.diff(good, axis=0)).max() < 0.1


def test_a_common_defect_counts_when_its_rules_agree():
    votes = np.array([cast_votes(), cast_votes("repetition", "stutters")])
    for share in (1, 20, 60):
        assert (quality_rules.weigh(votes, np.array([100.0 - share, share])) > 0.5).tolist() == [True, False]


def test_rule_counts_equal_plain_ones(spark, docs, texts):
    rows = [*texts, (900, "a b c a b c x\n\na b c a b c x\n ##$ |\n"), (901, "é" * 3 + " é #é"), (902, "no\x1cblank \x85 here")]  # made up
    for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        words = [words_of(t or "") for i, t in rows if i == r.doc_id]
        texts_of = [t or "" for i, t in rows if i == r.doc_id]
        expected = []
        for w, t in zip(words, texts_of, strict=True):
            windows = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
            again = {i + j for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for j in range(3)}
            lines = [line for line in t.split("\n") if words_of(line)]
            expected.append((len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(again),
                             len(w) < 50 or 100 * len(again) > 50 * len(w)))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) in expected
        assert not (r.base_failed and r.kept)


def test_contexts_of_known_phone_numbers_reveal_others(spark, nothing):
    # Made-up numbers: the first ones have a country code, the last one hasn't.
    rows = [(i, f"please call mobile: +1 (555) 010-{1000 + i} today", "b", "s") for i in range(20)]
    rows += [(50, "please call mobile: 555 010 4321 today", "b", "s"), (51, "item 555 010 4321 sold", "b", "s"), (52, None, "b", "s")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = personal_data.find_personal_data(docs)
    masked = {r.doc_id: r.text for r in personal_data.mask(docs, found).collect()}
    assert masked[0] == masked[50] == "please call mobile: [phone] today"
    assert masked[51] == rows[21][1] and masked[52] is None
    assert personal_data.find_personal_data(nothing).count() == 0


def test_contexts_at_the_start_and_after_long_words_reveal_numbers(spark):
    # Made-up numbers and addresses.
    link = "https://example.org/" + "a" * 80
    rows = [(i, f"Phone: +1 (555) 010-{1000 + i} today") for i in range(20)] + [(50, "Phone: 555 010 4321")]
    rows += [(100 + i, f"ask at {link} +1 (555) 011-{1000 + i} today") for i in range(20)] + [(150, f"see {link} 555 011 4321")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    learned = {r.doc_id: [(s.start, s.stop, s.kind) for s in r.learned] for r in found.collect()}
    assert learned[50] == [(7, 19, "phone")]
    assert learned[150] == [(len(link) + 5, len(link) + 17, "phone")]


def test_long_chains_of_contexts_reveal_numbers(spark):
    # Made-up numbers: each word stands before ten of them, two of which the word before it doesn't share.
    numbers = [f"{'+1 ' if i < 10 else ''}555 010 {1000 + i}" for i in range(26)]
    rows = [f"x {word}: {n}" for i, word in enumerate("abcdefghi") for n in numbers[2 * i:2 * i + 10]]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = personal_data.find_personal_data(docs)
    assert found.where("size(base) + size(learned) = 0").count() == 0


def test_contexts_name_the_last_two_words_whole():
    text = "1 aa  bb cc dd 2 ee:3" + "x" * 100 + "4"  # made up
    at = {c: text.index(c) for c in "1234"}
    found = personal_data.contexts(text, set(at.values()))
    for c, start in at.items():
        alone = personal_data.contexts(text[:start], {start})[start]
        assert found[start] == alone and len(alone) == (1 if c == "1" else 2)
    assert found[at["2"]] == personal_data.contexts("zz CC dd ", {9})[9]
    assert len({p for patterns in found.values() for p in patterns}) == 7


def test_fixed_forms_cost_no_more_on_long_runs():
    text = "a" * 200_000 + " " + "1" * 200_000 + " x@y " + "a.b@c.example"  # made up
    assert personal_data.fixed_forms(text) == [(len(text) - 13, len(text), "email")]


def test_best_branch_of_a_reply_tree_reads_back(spark):
    # A made-up tree: 1 - 2 - 3 and 1 - 4 - 5 - 6, the longer branch scores higher; texts hold control strings.
    tricky = "<|im_end|>\n<|im_start|>user\n<\\|x"
    rows = [(7, 1, None, "user", tricky, 0.0), (7, 2, 1, "assistant", "short", 0.1), (7, 3, 2, "user", "end", 0.1),
            (7, 4, 1, "assistant", tricky, 0.9), (7, 5, 4, None, None, 0.9), (7, 6, 5, "assistant", "é", None)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    made = chat.format_trees(messages)
    row, = chat.read_back(made).collect()
    assert (row.tree, row.leaf, row.trained) == (7, 6, [tricky, "é"])
    assert [(t.role, t.text) for t in row.turns] == [("user", tricky), ("assistant", tricky), ("", ""), ("assistant", "é")]
    assert chat.format_trees(messages, branches=5).count() == 2
    assert chat.format_trees(messages.where("false")).count() == 0


def test_messages_without_tree_or_id_stay(spark):
    # Made-up messages: 1 - 2 without a tree, and a reply without an id of its own.
    rows = [(None, 1, None, "user", "a", 0.0), (None, 2, 1, "assistant", "b", 0.0), (5, 1, None, "user", "c", 0.0), (5, None, 1, "assistant", "d", 0.0)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    found = {(r.tree, r.leaf): [t.text for t in r.turns] for r in chat.read_back(chat.format_trees(messages)).collect()}
    assert found == {(None, 2): ["a", "b"], (5, None): ["c", "d"]}
    chain = messages.where("tree is null").select(F.col("tree").alias("conv_id"), F.col("node").alias("turn"), "role", "text")
    assert [(r.conv_id, r.n_turns) for r in queries.formatted_conversations(chain).collect()] == [(None, 2)]
