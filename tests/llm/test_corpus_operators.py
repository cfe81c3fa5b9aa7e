"""The corpus operators against brute force, on small made-up texts with NULLs, empties, repeats and long strings."""

import hashlib
import ipaddress
import random
import re
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tillroll.llm import pitman_yor, suffix_dedup
from tillroll.llm.byte_bpe import ByteBPE, decode, load_tokens
from tillroll.llm.deep_shallow import common_prefix, deep_shallow_sort
from tillroll.llm.language_divergence import divergence_rules
from tillroll.llm.lexical_packing import pack_documents
from tillroll.llm.pitman_yor import ORDER, Spelling, score_documents, spelled
from tillroll.llm.quality_model import isotonic, score_quality
from tillroll.llm.simhash import close_links, keep_one_per_group, simhash_groups
from tillroll.llm.surrogates import mentions, replace_personal_data, replaced, surrogate
from tillroll.llm.token_digests import token_digests
from tillroll.llm.vector_graph import nearest_by_inner_product
from tillroll.sources.sinks import shared_root

SCHEMA = "doc_id long, text string, words string, doc string"


@pytest.fixture(scope="module")
def texts():
    r = random.Random(3)
    word = lambda: "".join(r.choice("abcdé") for _ in range(r.randrange(1, 7)))
    prose = [" ".join(word() for _ in range(r.randrange(1, 400))) for _ in range(40)]
    return [*prose, prose[0], prose[0], prose[1] + " tail", None, "", " \n\t", "x" * 3000, "ab " * 900]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns named like the operators' own must not disturb them."""
    return spark.createDataFrame([(i, t, "w", None) for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_windows_and_lines(docs, texts, empty):
    for r in divergence_rules(docs).collect():
        text = texts[r.doc.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(triples)
        covered = {i + k for i, t in enumerate(triples) if times[t] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    assert divergence_rules(empty).count() == 0


def test_clean_prose_of_many_languages_is_kept(spark):
    # Made-up prose; the last two are word lists, one of them in Cyrillic.
    prose = {
        "ru": "Утром мы вышли из дома и пошли по дороге к реке. Было тихо, и только ветер шумел в деревьях. Мой брат сказал, что он не был здесь с детства, но помнит каждый камень. Мы долго сидели на берегу и смотрели, как вода уносит листья. Потом на другой стороне появился старик с собакой, и он спросил нас, не видели ли мы его лодку. Это было так странно, что мы не знали, что ответить.",
        "pl": "Rano wyszliśmy z domu i poszliśmy drogą do rzeki. Było cicho i tylko wiatr szumiał w drzewach. Mój brat powiedział, że nie był tu od dzieciństwa, ale pamięta każdy kamień. Długo siedzieliśmy na brzegu i patrzyliśmy, jak woda niesie liście. Potem po drugiej stronie pojawił się stary człowiek z psem i zapytał nas, czy nie widzieliśmy jego łodzi. To było tak dziwne, że nie wiedzieliśmy, co powiedzieć.",
        "el": "Το πρωί βγήκαμε από το σπίτι και πήγαμε με τα πόδια στο ποτάμι. Ήταν ήσυχα και μόνο ο άνεμος ακουγόταν στα δέντρα. Ο αδελφός μου είπε ότι δεν είχε έρθει εδώ από τότε που ήταν παιδί, αλλά θυμάται την κάθε πέτρα. Καθίσαμε για ώρα στην όχθη και κοιτάζαμε το νερό να παίρνει τα φύλλα. Μετά ήρθε ένας γέρος με τον σκύλο του και μας ρώτησε για τη βάρκα του.",
        "lv": "No rīta mēs izgājām no mājas un gājām pa ceļu uz upi. Bija kluss, un tikai vējš šalca kokos. Mans brālis teica, ka viņš šeit nav bijis kopš bērnības, bet atceras katru akmeni. Mēs ilgi sēdējām krastā un skatījāmies, kā ūdens nes lapas. Pēc tam otrā pusē parādījās vecs vīrs ar suni un jautāja mums, vai mēs neesam redzējuši viņa laivu. Tas bija tik dīvaini, ka mēs nezinājām, ko atbildēt.",
        "list": " ".join(f"{a}{b}" for a in "green silver wooden little heavy modern classic garden".split() for b in "table chair lamp shelf mirror carpet clock drawer".split()),
        "список": " ".join(f"{a}{b}" for a in "красный синий новый старый малый большой летний зимний".split() for b in "стол стул шкаф ковёр диван лампа ящик полка".split()),
    }
    table = spark.createDataFrame(list(prose.items()), "name string, text string")
    rows = {r.doc.name: r for r in divergence_rules(table).collect()}
    assert {n: r.kept for n, r in rows.items()} == dict.fromkeys(prose, True) | {"list": False, "список": False}, rows


def test_near_duplicates_share_a_component(docs, texts, empty):
    got = {r.doc_id: r for r in simhash_groups(docs).collect()}
    prints = [int(got[i].fingerprint, 16) for i in range(len(texts))]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    assert [got[i].component_id for i in range(len(texts))] == component
    assert keep_one_per_group(docs).count() == len(set(component))
    assert simhash_groups(empty).count() == 0


def test_large_blocks_link_what_small_blocks_link(spark):
    r = random.Random(1)
    centre = r.getrandbits(63)
    prints = {centre ^ (1 << r.randrange(60)) ^ (1 << r.randrange(60)) for _ in range(60)}
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    linked = [{x for row in close_links(table, 2, small=s).collect() for x in row} for s in (1, 1000)]
    assert linked[0] == linked[1]


def test_deep_shallow_order_and_prefixes():
    r = random.Random(2)
    strings = [b"common" * r.randrange(4) + bytes(r.choices(b"ab", k=r.randrange(9))) for _ in range(300)]
    order = list(deep_shallow_sort(strings))
    assert [i for i, _ in order] == sorted(range(300), key=lambda i: (strings[i], i))
    assert all(n == common_prefix(strings[i], strings[j]) for (j, _), (i, n) in zip(order, order[1:], strict=False))


def test_repeated_strings_go(docs, texts, empty):
    raw, length = [(t or "").encode() for t in texts], 400
    times = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    for r in suffix_dedup.remove_repeats(docs, length).collect():
        text = raw[r.doc.doc_id]
        gone = {j for i in range(len(text) - length + 1) if times[text[i : i + length]] > 1 for j in range(i, i + length)}
        assert bytes(r.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
    assert suffix_dedup.remove_repeats(empty, length).count() == 0


def test_surrogates_keep_identity_and_leave_clean_text_alone(spark, docs, texts, empty):
    # Made-up personal data.
    text = "Mrs. Anna Keller (anna@mail.example.com, +1 (269) 555-3296) met Edward Ford. Anna@mail.example.com. Order 9311664600839016."
    kinds = [m[2].split()[0] for m in mentions(text)]
    assert kinds == ["given", "surname", "email", "phone", "given", "surname", "email"]
    out = replace_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), b"key").first().text
    mails = re.findall(r"[\w.]+@[\w.]+\w", out)
    assert mails[0] == mails[1] and "9311664600839016" in out and not re.search("Keller|Ford|anna|555-3296", out)
    assert {r.doc_id: r.text for r in replace_personal_data(docs, b"key").collect()} == dict(enumerate(texts))
    assert replace_personal_data(empty, b"key").count() == 0


def test_persons_and_phones_outside_the_surrogates_are_found():
    # Made-up personal data.
    people = ["John Smith", "Maria Lopez", "Dr. Miller", "Prof. Dr. Weber", "Ольга Петрова", "Sean O'Brien", "Thomas McDonald"]
    phones = ["06 12 34 56 78", "030 1234567", "020 7946 0958", "612 34 56 78", "8 (495) 123-45-67"]
    for name in people:
        found = mentions(f"Then {name} came.")
        assert found and found[-1][1] == len(f"Then {name}") and found[-1][2].startswith("surname"), name
    for number in phones:
        assert [m[:3] for m in mentions(f"Call {number}.")] == [(5, 5 + len(number), "phone")], number
    assert not mentions("In 2024 there were 12 345 678 people, 0.5 % more than on 01-02-2023.")


def test_people_with_one_surname_stay_apart(spark):
    # Made-up people.
    names = "Alice Laura Emma Olivia Sarah Julia Anna Maria Linda Susan Karen Nancy Lisa Betty Helen Sandra Donna Carol Ruth Sharon John Paul Mark Peter David".split()
    table = spark.createDataFrame([(i, f"{n} Ford") for i, n in enumerate(names * 2)], "doc_id long, text string")
    out = {r.doc_id: r.text for r in replace_personal_data(table, b"key").collect()}
    assert len(set(out.values())) == len(names) and all(out[i] == out[i + len(names)] for i in range(len(names)))


def test_every_mention_of_a_named_person_is_replaced():
    # Made-up people.
    text = "Anna Keller came. Keller left. Anna laughed at Keller's hat. Later Anna Schmidt arrived, and Anna sat down."
    out = replaced(text, b"key", {})
    first, second = out.split()[:2]
    assert not re.search("Anna|Keller|Schmidt", out)
    assert out.startswith(f"{first} {second} came. {second[:-1] if second.endswith('.') else second} left. {first} laughed at {second}'s hat.")
    assert re.search(r"Later (\S+) \S+ arrived, and \1 sat down", out)
    assert [m[3] for m in mentions("Mr Field waited. Field work is hard in a field. We saw Field again.")] == ["Field", "Field"]
    assert mentions("Then Wei Zhang came.")[0][3] == "Wei Zhang" and not mentions("Anna laughed.")


def test_spellings_of_one_entity_agree_and_stay_valid():
    # Made-up account numbers, addresses and secrets.
    text = "Pay DE89 3704 0044 0532 0130 00 or DE89370400440532013000. Norway: NO93 8601 1117 947. BE68 5390 0754 7034 IS ours."
    out = replaced(text, b"key", {})
    accounts = [x.replace(" ", "") for x in re.findall(r"[A-Z]{2}\d\d(?: ?\d{2,4})+", out)]
    assert accounts[0] == accounts[1] != "DE89370400440532013000" and len(accounts) == 4 and " IS ours." in out
    for a in accounts:
        assert int("".join(str(int(c, 36)) for c in a[4:] + a[:4])) % 97 == 1
    hosts = replaced("From 2001:db8::8a2e:370:7334 and 2001:0DB8:0000:0000:0000:8A2E:0370:7334, at 12:30:45, std::vector, ::1.", b"key", {})
    found = re.findall(r"2001:[0-9A-Fa-f:]+", hosts)
    assert len({ipaddress.ip_address(f) for f in found}) == 1 and len(found) == 2 and "370:7334" not in hosts
    assert hosts.endswith("at 12:30:45, std::vector, ::1.")
    secret = "Zx9" * 200
    assert "Zx9Zx9" not in replaced(f"password = {secret} end", b"key", {})


def test_surnames_are_plain_and_many():
    drawn = {surrogate(b"key", "surname latin", f"Name{i}") for i in range(20_000)}
    assert len(drawn) > 5_000 and all(re.fullmatch("[A-Z][a-z]+", n) for n in drawn)
    assert all(re.fullmatch("[A-Z][a-z]+", surrogate(b"key", "surname latin", "Keller", a)) for a in range(6))


def test_encoding_equals_the_library_and_decodes(docs, texts, tokenizer_dir):
    import tiktoken

    tokens = load_tokens(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    r = random.Random(4)
    odd = ["".join(r.choices([*"ab1 \n\t'.é中", "'ll", "'s", "　"], k=30)) for _ in range(500)] + ["", "a" * 3000]
    encoder = ByteBPE(tokens)
    ids, offsets = encoder.encode(odd)
    assert [ids[s:e].tolist() for s, e in zip(offsets, offsets[1:], strict=False)] == [library.encode_ordinary(t) for t in odd]
    assert [decode(tokens, ids[s:e], part=7) for s, e in zip(offsets, offsets[1:])] == [t.encode() for t in odd]
    for row in token_digests(docs).collect():
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_every_token_is_packed_once(docs, texts, empty):
    pieces = pack_documents(docs, window=256).toPandas()
    for _, of in pieces.sort_values("start").groupby("doc_id"):
        assert (of["start"] == of["length"].cumsum() - of["length"]).all() and of["length"].sum() == of["doc_tokens"].iloc[0]
    sizes = pieces.groupby("sequence_id")["length"].sum()
    assert pieces["doc_id"].nunique() == len(texts) and ((sizes & (sizes - 1)) == 0).all() and sizes.max() == 256
    assert pack_documents(empty).count() == 0


def test_packed_ids_equal_the_library(spark, texts, tokenizer_dir):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    r = random.Random(8)
    odd = ["".join(r.choices([*"ab1 \n\t'.é中", "'ll", "'s", "　", "<|endoftext|>", " <|endoftext|> "], k=30)) for _ in range(300)]
    odd += [t or "" for t in texts]
    packed = pack_documents(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"), window=64).toPandas()
    for d, of in packed.sort_values("start").groupby("doc_id"):
        assert np.frombuffer(b"".join(of["ids"]), "<u4").tolist() == [*library.encode(odd[d], add_special_tokens=False).ids, 1]


def test_documents_on_one_subject_share_windows(spark):
    # Made-up texts on thirty subjects, dealt out in turn over many partitions.
    r = random.Random(9)
    subjects = [[f" {a}{b}" for a in r.sample("violin glacier turbine orchid senate enzyme harbor falcon".split(), 2) for b in ("", "s")] for _ in range(30)]
    subjects = [[*w, f" quark{i}", f" Subject{chr(65 + i % 26)}{i}"] for i, w in enumerate(subjects)]
    common = " the of and to a in that it is was for on with as he his be at by".split()
    text = lambda words: "".join(r.choice(words) if r.random() < 0.4 else f" {r.choice(common)}" for _ in range(100))
    docs = spark.createDataFrame([(i, text(subjects[i % 30])) for i in range(1200)], "doc_id long, text string").repartition(16)
    packed = pack_documents(docs, window=1024).toPandas()
    windows = [of["doc_id"].to_numpy() % 30 for _, of in packed.groupby("sequence_id") if len(of) > 1]
    together = sum((w == np.bincount(w).argmax()).sum() for w in windows) / sum(map(len, windows))
    assert together > 0.7, together


def test_spelling_probabilities_sum_to_one(docs, texts, empty):
    cells, counts = np.unique(spelled([b"the", b"then", b"cat"])[0], return_counts=True)
    model = Spelling(cells, counts)
    for context in (0, int(cells[0]) >> 9):
        assert np.allclose(model._predict(ORDER, np.arange(257) + (context << 9)).sum(0), 1)
    rows = score_documents(docs).collect()
    assert len(rows) == len(texts) and all(r.score <= 0 and r.n_tokens == len((texts[r.doc_id] or "").split()) + 1 for r in rows)
    assert score_documents(empty).count() == 0


def test_held_out_text_scores_above_its_shuffled_words(spark):
    # Made-up sentences.
    r = random.Random(6)
    parts = ["the a this", "old small grey", "dog cat horse", "sat slept stood", "near behind under", "the our their", "open wooden garden", "gate bench wall"]
    text = lambda: " ".join(r.choice(p.split()) for _ in range(6) for p in parts)
    rows = [(i, text()) for i in range(300)]
    mixed = [(i, " ".join(r.sample(t.split(), 48))) for i, t in rows]
    scores = [
        {x.doc_id: x.score for x in score_documents(spark.createDataFrame(table, "doc_id long, text string")).collect() if x.held_out}
        for table in (rows, [m if zlib.crc32(str(i).encode()) % 10 == 0 else (i, t) for (i, t), m in zip(rows, mixed, strict=True)])
    ]
    assert len(scores[0]) > 10 and all(scores[0][i] > scores[1][i] + 5 for i in scores[0])


def test_language_model_stores_little_and_ignores_partitions(spark):
    r = random.Random(8)
    common = ["".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(3000)]
    rows = [(i, " ".join(common[int(3000 * r.random() ** 3)] for _ in range(400))) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    folder = Path(shared_root(spark).removeprefix("file:")) / "tillroll/llm"
    size = lambda: sum(f.stat().st_size for f in folder.rglob("*.parquet") if f.is_file())
    before = size()
    once = {x.doc_id: x.score for x in score_documents(table.repartition(2), bucket_bytes=400_000).collect()}
    assert 0 < size() - before < sum(len(t) for _, t in rows)
    again = {x.doc_id: x.score for x in score_documents(table.repartition(5), bucket_bytes=400_000).collect()}
    assert all(abs(once[i] - again[i]) < 1e-3 for i in once)


def test_packed_blocks_are_not_compressed_again(spark):
    folder = Path(shared_root(spark).removeprefix("file:")) / "tillroll/llm"
    before = set(folder.rglob("*.parquet"))
    assert score_documents(spark.createDataFrame([(1, "one two three"), (2, "two three")], "doc_id long, text string")).count() == 2
    files = [f for f in set(folder.rglob("*.parquet")) - before if f.is_file() and f.parent.name.startswith(("chunks-", "counted-", "seats-"))]
    groups = [g for m in map(pq.read_metadata, files) for g in map(m.row_group, range(m.num_row_groups))]
    assert groups and {g.column(c).compression for g in groups for c in range(g.num_columns)} == {"UNCOMPRESSED"}


def test_pairs_of_words_are_found_in_little_memory():
    rng = np.random.default_rng(1)
    tokens, ranks, sizes = rng.integers(0, 1000, 300_000), rng.permutation(1000), np.full(10, 100)
    tracemalloc.start()
    before, after, at = pitman_yor._links(tokens, ranks, sizes)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(after[at], ranks[tokens]) and np.array_equal(before[at], np.roll(ranks[tokens], 1))
    assert peak < 5 * tokens.nbytes


def test_unseen_words_are_judged_by_their_spelling(spark):
    taught = [(i, "nation station ration motion lotion notion potion") for i in range(1, 40)]
    held = [i for i in range(1000, 1100) if zlib.crc32(str(i).encode()) % 10 == 0][:2]
    table = spark.createDataFrame([*taught, (held[0], "mation"), (held[1], "xqzvkj")], "doc_id long, text string")
    score = {x.doc_id: x.score for x in score_documents(table).collect()}
    assert score[held[0]] > score[held[1]] + 2


def test_quality_is_learned_from_labels(spark, empty):
    good, bad = "The cat sat on the mat and looked at us.\n", "BUY### NOW$$$ %%% !!! "
    table = spark.createDataFrame([(i, (good if i % 2 else bad) * (1 + i % 7)) for i in range(400)], "doc_id long, text string")
    labels = spark.range(400).selectExpr("id as doc_id", "cast(id % 2 as int) as quality")
    held = [r for r in score_quality(table, labels).collect() if r.held_out]
    assert held and all(r.predicted == r.doc_id % 2 for r in held)
    assert score_quality(empty, labels).count() == 0
    assert isotonic(np.array([1.0, 0.0, 2.0]), np.ones(3)).tolist() == [0.5, 0.5, 2.0]


def test_graph_search_finds_the_nearest(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((1200, 16))
    x[700:900] = x[700]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_by_inner_product(table, table.filter("vec_id % 20 = 0"), k=10, shard_rows=500).toPandas()
    hits = 0
    for q, of in found.groupby("query_id"):
        score = x @ x[q]
        score[q] = -np.inf
        hits += (of["score"] >= np.sort(score)[-10] - 1e-9).sum()
    assert len(found) == 600 and hits >= 0.9 * 600
