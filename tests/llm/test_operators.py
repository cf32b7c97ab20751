"""The corpus operators against brute-force versions, on small rows with odd cases.

All texts, addresses and credentials here are made up for the tests.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import (bytebpe, copies, language, linerules, packing, quality, repeats, revisits,
                            similarity, surrogates)

# The last three columns have names that operators use themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "removed string, component long, kept boolean")


def _texts() -> list[str | None]:
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "b c d f g l m n p r".split() for b in "a e i o u an er".split()]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    long = line(120)
    near = long.split()
    near[60] = "other"
    return [None, "", "  \n\t", "One", "one", "ONE", long, long, long.upper(), " ".join(near),
            f"{line(30)}\n{long[:300]}\n{line(30)}", "ab" * 300, "É " * 40, line(15), line(3000),
            "a\nb\na\n\nb", "x" * 3000, " ".join(["same"] * 30)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", None if i % 3 else "host", len(t or ""), "x", 1, True) for i, t in texts.items()]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None, None, None)], SCHEMA).repartition(3)


def _rows(df, key="doc_id"):
    rows = df.collect()
    found = {row[key]: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_copies(documents, texts):
    same = {i: "".join(c.lower() if c.isascii() else c for c in t or "") for i, t in texts.items()}
    for size in (copies.BUCKET_BYTES, 200):  # one bucket, and many splits
        found = _rows(copies.find_copies(documents, size))
        assert set(found) == set(texts)
        for i, text in same.items():
            group = [j for j in same if same[j] == text]
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(group), len(group), i == max(group))
            assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert copies.drop_copies(documents).columns == documents.columns


def test_copies_in_very_many_batches_are_merged_in_passes(spark):
    text = "case doc_id % 4 when 0 then concat('own ', doc_id) when 1 then '' else repeat('Same ', 30) end"
    frame = spark.range(0, 800, 1, 200).toDF("doc_id").withColumn("text", F.expr(text))
    found = _rows(copies.find_copies(frame, 1000))
    assert {i: (row.keep_id, row.group_size) for i, row in found.items()} == {
        i: ((i, 1), (797, 200), (799, 400), (799, 400))[i % 4] for i in range(800)}


def test_similar_documents(documents, texts):
    grams = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        grams[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    found = _rows(similarity.join_similar(documents))
    for i, own in grams.items():
        links = [j for j in grams if j != i and own and len(own & grams[j]) >= 0.8 * len(own | grams[j])]
        assert found[i].n_links == len(links)
        assert found[i].class_id == min([i, *links])
    assert similarity.drop_similar(documents).count() == sum(i == r.class_id for i, r in found.items())


def test_pruning_keeps_pairs_at_the_threshold():
    steps = similarity.least_matches(0.8, 1e-4)
    assert [n for n, _ in steps] == [20, 40, 60, 80, 100]
    assert all(least < 0.8 * n for n, least in steps) and steps[-1][1] > 50


def test_repeated_passages(documents, texts):
    seen, found = set(), _rows(repeats.remove_repeats(documents))
    for i, text in texts.items():
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            window = data[start:start + 100]
            gone[start:start + 100] |= window in seen
            seen.add(window)
        spans = int((gone & ~np.append(False, gone[:-1])[:len(gone)]).sum())
        kept = bytes(b for b, out in zip(data, gone) if not out)
        assert tuple(found[i])[1:] == (len(data), int(gone.sum()), spans, kept)


def test_line_rules(spark, documents, texts):
    found = _rows(linerules.judge(documents))
    assert (found[15].n_dup_lines, found[17].n_repeat_words, found[0].n_words) == (2, 30, 0)
    assert found[17].base_failed and not found[0].kept and found[14].kept
    shared = "subscribe to our letter for more of this"
    rng = random.Random(1)
    rows = [(i, "\n".join([shared.title(), " ".join(str(rng.random()) for _ in range(25))]), "one") for i in range(30)]
    rows += [(99, f"{shared}\n{shared} \na b c d", "one")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cleaned = _rows(linerules.clean(frame))
    assert set(cleaned) == set(range(30))
    assert all(row.text == rows[i][1].split("\n")[1] for i, row in cleaned.items())


def test_copies_of_a_document_do_not_make_its_lines_boilerplate(spark):
    text = "\n".join(" ".join(f"w{i}{j}" for j in range(12)) for i in range(4))
    frame = spark.createDataFrame([(i, text, "one") for i in range(50)], "doc_id long, text string, source string")
    assert linerules.judge(frame).where("kept").count() == 50


def test_template_with_lines_longer_than_the_pages_own_is_boilerplate(spark):
    template = [" ".join(f"{name}{i}" for i in range(n)) for name, n in (("licence", 60), ("cookie", 50), ("menu", 4))]
    own = [" ".join(f"own{i}x{j}" for j in range(40)) for i in range(60)]
    frame = spark.createDataFrame([(i, "\n".join([*template, text]), "one") for i, text in enumerate(own)],
                                  "doc_id long, text string, source string")
    found = _rows(linerules.judge(frame))
    assert all(len(row.removed) == 3 and row.n_words_left == 40 for row in found.values())


def test_copies_do_not_raise_the_limit_for_boilerplate(spark):
    words = lambda name, n: " ".join(f"{name}x{j}" for j in range(n))
    rows = [(i, words("copied", 30), "one") for i in range(3000)]
    rows += [(i, words(f"own{i}", 30) + ("\nall rights reserved here" if i % 5 == 0 else ""), "one")
             for i in range(3000, 3100)]
    found = _rows(linerules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert {i for i, row in found.items() if row.removed} == set(range(3000, 3100, 5))


@pytest.mark.parametrize("pages", [60, 6000])
def test_pages_with_many_shared_lines_and_one_own_lose_the_shared_ones(spark, pages):
    menu = [f"menu entry {i}" for i in range(40)]
    frame = spark.range(pages).select(
        F.col("id").alias("doc_id"), F.lit("one").alias("source"),
        F.concat(F.lit("\n".join(menu) + "\n"), F.array_join(F.transform(
            F.sequence(F.lit(1), F.lit(60)), lambda i: F.concat_ws("x", F.lit("own"), "id", i)), " ")).alias("text"))
    found = linerules.judge(frame).groupBy(F.size("removed"), "n_words_left", "kept").count().collect()
    assert [tuple(row) for row in found] == [(40, 60, True, pages)]


def _line_rules(rows):
    """The counts and the verdict of every text, straight from their definitions."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text, _ in rows}
    lines = {i: [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)] for i, text, _ in rows}
    fold = lambda text: tuple(re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)))
    hosts, sharing = {}, {}
    for i, _, host in rows:
        own = tuple(map(fold, lines[i]))
        hosts.setdefault(host, set()).add(own)
        for line in own:
            sharing.setdefault((host, line), set()).add(own)
    out = {}
    for i, text, host in rows:
        windows = [tuple(words[i][j:j + 8]) for j in range(len(words[i]) - 7)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {j + k for j, w in enumerate(windows) if w in often for k in range(8)}
        most = max(10, len(hosts[host]) / 100)
        left = sum(len(fold(x)) for x in lines[i] if len(sharing[host, fold(x)]) <= most)
        n = len(words[i])
        failed = n < 20 or 100 * len(repeated) > 30 * n
        out[i] = (n, sum(map(len, words[i])), len(re.findall(r"[#*$%&|<>]", text or "")),
                  len(lines[i]) - len(set(lines[i])), len(repeated), failed, not failed and left >= 0.3 * n, left)
    return out


def test_line_rules_equal_their_definitions(spark, texts):
    rng = random.Random(8)
    some = ["é#1", "a", "B", "<p>", "|", "\u3000x", "über", "$5", "c", "d\te", "f\r", "&amp;"]
    pool = [" ".join(rng.choices(some, k=rng.choice([1, 4, 9, 14]))) for _ in range(60)]
    rows = [(i, t, None) for i, t in texts.items()]
    line = lambda i: (rng.choice(pool) if i % 4 == 0 or rng.random() < 0.6
                      else " ".join(map(str, rng.sample(range(999), 12))))
    rows += [(100 + i, "\n".join(line(i) for _ in range(rng.randrange(9))), rng.choice(["one", "two", None]))
             for i in range(400)]
    rows += [(1000 + i, text, host) for i, (_, text, host) in enumerate(rows[-50:])]
    found = linerules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3))
    expected = _line_rules(rows)
    assert {row[0]: (*row[1:8], row.n_words_left) for row in found.collect()} == expected
    assert any(not row[5] and not row[6] for row in expected.values())  # some are depleted


def test_byte_bpe(documents, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=bytebpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = bytebpe.encode(documents.where("doc_id is not null").select("doc_id", "text"), "text", path)
    for i, row in _rows(bytebpe.decode(coded, "ids", path)).items():
        assert row.ids == library.encode_ordinary(texts[i] or "")
        assert row.decoded == (texts[i] or "").encode()


def test_packing(documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokens, sequences = {}, {}
    for row in packing.pack(documents, path, length=64, open_windows=2).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        tokens.setdefault(row.doc_id, []).append((row.start, ids))
        sequences.setdefault(row.sequence_id, []).append((row.offset, len(ids)))
    for i, text in texts.items():
        whole = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [x for _, ids in sorted(tokens[i]) for x in ids] == whole
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_surrogates(spark):
    texts = {1: 'Call +1 (017) 555-7713 or mail Ann.22@mail4.example.com, token = "04dbebab91ab85687d33eeaa"',
             2: "ann.22@MAIL4.example.com from 10.20.30.40 paid with 4845 1681 1440 7329", 3: None, 4: "",
             5: "order 9807915762804490 has no check digit, version 1.2.3 neither", 6: "Frau Anna Weber met Mr. Weber"}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {i: row.text for i, row in _rows(surrogates.replace_private(frame, "key")).items()}
    assert (found[3], found[4], found[5]) == (None, "", texts[5])
    for private in ("555-7713", "Ann.22", "04dbebab", "ann.22", "10.20.30.40", "4845 1681", "Anna", "Weber"):
        assert not any(private in (text or "") for text in found.values())
    mail = re.search(r"\S+@\S+com", found[1]).group()
    assert mail.lower() == re.search(r"\S+@\S+com", found[2]).group().lower() and mail[0].isupper()
    card = re.sub(r"\D", "", found[2][-19:])
    assert surrogates.check_digit(card[:-1]) == card[-1]
    given, first, second = re.fullmatch(r"Frau (\w+na) (\w+) met Mr\. (\w+)", found[6]).groups()
    assert first == second != given


def test_names_are_replaced_without_their_title_too(spark):
    texts = {1: "Weber was late. Frau Anna Maria Weber came. Later Weber said that ANNA and Weber's dog left Webers Haus.",
             2: "Mr. O'Neil-Smith met Mrs Kim. O'Neil-Smith and Kim'll stay in the Kim-Haus.",
             3: "Weber without a title, and the weber of cloth"}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {i: row.text for i, row in _rows(surrogates.replace_private(frame, "key")).items()}
    weber, anna, maria = re.fullmatch(
        r"(\w+) was late\. Frau (\w+) (\w+) \1 came\. Later \1 said that [A-Z]+ and \1's dog left \1s Haus\.", found[1]).groups()
    assert anna.upper() in found[1] and len({weber, anna, maria, "Weber", "Anna", "Maria"}) == 6
    smith, kim = re.fullmatch(r"Mr\. (\w+) met Mrs (\w+)\. \1 and \2'll stay in the \2-Haus\.", found[2]).groups()
    assert smith != kim != "Kim" and found[3] == texts[3]


def test_masked_secrets_stay_and_short_addresses_never_run_out(spark):
    masked = 'password: ******** and token = "--------"'
    short = [f"{a}@{b}.co" for a in "abcdefghijklmnopqrstuvwxyz012345" for b in "abcdefghijklmnopqrstuvwxyz0123"]
    frame = spark.createDataFrame([(0, masked), (1, "secret=*******a"), *enumerate(short, 2)], "doc_id long, text string")
    found = {i: row.text for i, row in _rows(surrogates.replace_private(frame)).items()}
    assert found[0] == masked and "*******a" not in found[1]
    drawn = {found[i] for i in range(2, len(short) + 2)}
    assert len(drawn) == len(short) and not drawn & set(short)


def test_more_kinds_of_private_data(spark):
    # All made up; the account number is the usual example of a valid one.
    texts = {1: "SSN 123-45-6789, account DE89 3704 0044 0532 0130 00 at 2001:db8::ff00:42:8329.",
             2: "Yesterday Anna Weber met Juan García Pérez; Weber left.", 3: "DE89 3704 0044 0532 0130 01, 12:30:45, a::b, 000-12-3456"}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {i: row.text for i, row in _rows(surrogates.replace_private(frame, "key")).items()}
    account = re.search(r"account (DE\d\d(?: \d{4}){4} \d\d) at", found[1]).group(1).replace(" ", "")
    assert surrogates.account_check("DE", account[4:]) == account[2:4] and account[4:] != "370400440532013000"
    assert re.match(r"SSN \d{3}-\d{2}-\d{4},", found[1]) and "123-45-6789" not in found[1] and "2001:db8" not in found[1]
    weber = re.fullmatch(r"Yesterday (\w+na) (\w+) met (\w+) (\w+) (\w+); \2 left\.", found[2])
    assert weber and not {"Anna", "Weber", "Juan", "García", "Pérez"} & set(weber.groups())
    assert found[3].startswith(texts[3][:38])


def test_surrogates_are_distinct_and_new(spark):
    names = [f"name{i}" for i in range(400)]
    names += [surrogates.draw(b"key", "surname latin ", name, 0) for name in names[:50]]  # already in use
    entities = spark.createDataFrame([("surname latin ", name) for name in set(names)], "kind string, value string")
    found = surrogates.assign(entities, b"key").collect()
    assert {row.value for row in found} == set(names)
    drawn = {row.surrogate for row in found}
    assert len(drawn) == len(found) and not drawn & set(names)


def test_quality(spark):
    rng = random.Random(5)
    good = lambda: " ".join(rng.choice(["the", "river", "was", "cold", "again", "today"]) for _ in range(60))
    rows = [(i, good() if i % 2 else good().replace(" ", "$$$ "), i % 2) for i in range(300)]
    frame = spark.createDataFrame([*rows, (300, None, None), (301, "", None)], "doc_id long, text string, quality int")
    found = _rows(quality.scored_documents(frame, frame.select("doc_id", "quality")))
    assert len(found) == 302 and all(0 <= row.score <= 1 for row in found.values())
    assert all(found[i].predicted == label for i, _, label in rows if found[i].held_out)
    with pytest.raises(ValueError):
        quality.learn(frame, frame.where("quality = 1").select("doc_id", F.col("quality").alias("label")))


def test_language(spark):
    known = {"en": "the house and the river were there with them", "de": "und der hund ist nicht mit ihnen gegangen"}
    frame = spark.createDataFrame([(i, known[lang], lang) for i, lang in enumerate(list(known) * 5)],
                                  "doc_id long, text string, lang string")
    pages = [(1, "http://a.example.de/1", f"<html lang='en'><p>{known['de']} {known['de']}</p>"),
             (2, "http://a.example.de/2", f"<p>{known['de']}</p>"), (3, "http://a.example.de/3", None),
             (4, None, f"<html lang=\"en-GB\">{known['en']}"), (5, "nonsense", "")]
    found = _rows(language.identify(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                    *language.learn(frame)), "page_id")
    assert [found[i].lang for i in (1, 2, 3, 4)] == ["de", "de", "de", "en"] and len(found) == 5
    assert found[1].declared == "en" and found[3].probability < found[2].probability


def test_rare_language_is_learned(spark):
    known = {"en": "the house and the river were there with them", "de": "und der hund ist nicht mit ihnen gegangen"}
    rows = [(i, known["de" if i in (7, 900) else "en"], "de" if i in (7, 900) else "en") for i in range(2000)]
    languages, table = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 50)
    assert languages == ["de", "en"]
    pages = spark.createDataFrame([(1, "http://a.example/1", f"<html lang='de'>{known['de']}")],
                                  "page_id long, url string, html string")
    assert language.identify(pages, languages, table).first().lang == "de"


def test_revisits(spark):
    day = dt.datetime(2024, 5, 1)
    at = lambda hours: day + dt.timedelta(hours=hours)
    rows = [(1, "http://www.A.example/x/?utm_source=f&b=2&a=1#top", at(0), "response", {"ETag": "1", "Content-Type": "t"}, "old"),
            (2, "https://a.example/x?a=1&b=2", at(1), "response", {"ETag": "W/2", "Server": "s"}, "new"),
            (3, "http://a.example/x?a=1&b=2", at(60), "revisit", {"etag": "2", "Date": "d", "Content-Type": "no"}, None),
            (4, "http://a.example/x?b=2&a=1", at(0.5), "revisit", {"etag": "2"}, None),
            (5, "http://a.example/other", at(2), "revisit", None, None), (6, None, at(2), "revisit", {}, None),
            (7, "http://a.example/x?a=1&b=2", at(1), "revisit", {"etag": "2"}, None),
            (8, "http://a.example/x?a=1&b=2", None, None, None, None)]
    frame = spark.createDataFrame(rows, "record_id long, url string, date timestamp, kind string, "
                                        "headers map<string,string>, body string")
    found = _rows(revisits.resolve(frame), "record_id")
    assert {i: row.outcome for i, row in found.items()} == {3: "resolved", 4: "mismatch", 5: "no_original",
                                                            6: "no_original", 7: "resolved"}
    assert (found[3].original_id, found[3].body) == (2, "new") and found[4].body is None
    assert found[3].headers == {"etag": "2", "server": "s", "date": "d"}


def test_documents_without_an_id_stay_in_the_pipeline(spark):
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(30))
    frame = spark.createDataFrame([(i if i < 5 else None, text(i), "one") for i in range(20)],
                                  "doc_id long, text string, source string").repartition(3)
    found = _rows(corpus_pipeline.good_documents(spark, frame, ""))
    assert set(found) == set(range(20)) and {row.text for row in found.values()} == {text(i) for i in range(20)}
    assert all(found[i].text == text(i) for i in range(5))


def test_empty_tables(spark, documents):
    none = documents.where("false")
    folder = os.environ["TOKENIZER_DIR"]
    assert copies.find_copies(none).isEmpty() and similarity.join_similar(none).isEmpty()
    assert repeats.remove_repeats(none).isEmpty() and linerules.clean(none).isEmpty()
    assert packing.pack(none, f"{folder}/word_bpe_49k.json").isEmpty()
    assert surrogates.replace_private(none, "key").isEmpty()
    assert bytebpe.round_trip(none, f"{folder}/byte_bpe_50k.tiktoken").isEmpty()
