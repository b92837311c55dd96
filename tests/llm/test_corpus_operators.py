"""Corpus operators against brute force on small made-up texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from lendwatch.llm import line_blocks, mixing, ngram_join, overlap, personal_data, quality, repeats, secret_scan, shards, urls

SPACE_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _word(k):
    return hashlib.md5(str(k).encode()).hexdigest()[: 3 + k % 5]


def _prose(seed, n):
    return [_word((seed * 7919 + i * i) % 5003) for i in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages and odd rows."""
    base, passage = _prose(1, 200), _prose(2, 40)
    out = {0: " ".join(base), 1: " ".join(base), 2: " ".join(["new", *base[1:]]), 3: " ".join(base[:100] + ["x"] + base[100:])}
    out |= {10 + k: " ".join(_prose(50 + k, 60 + k) + passage + _prose(90 + k, 30)) for k in range(12)}
    out |= {30: None, 31: "", 32: " \t\n", 33: "a b c", 34: "A b\tC ", 35: "la " * 60, 36: "x y " + "la " * 45, 37: "one two " * 30}
    return out | {38: "\n".join(["first line here"] * 3 + [" ".join(passage)]), 39: "é" * 500 + " $$$"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en", f"s{k % 2}", "clash") for k, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string").repartition(3)


def test_near_duplicates(docs, texts):
    sets = {}
    for k, t in texts.items():
        w = SPACE_WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[k] = {tuple(w[i : i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} - {()}
    group = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(docs, 4, 85).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in texts}


def test_near_duplicates_among_documents_that_quote_one_passage(spark):
    """Fragments of the passage are common to all; near copies are still found."""
    draw = random.Random(5)
    passage = [f"quote{i}" for i in range(150)]
    rows = []
    for i in range(80):
        own = [f"w{draw.randrange(10**6)}" for _ in range(60 + i)]
        rows.append((2 * i, " ".join(own + passage)))
        if i % 4 == 0:  # a near copy: one word changed, one added
            rows.append((2 * i + 1, " ".join([*own[:20], "changed", *own[21:], *passage, "added"])))
    groups = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), n=4, percent=85)
    found = {r.doc_id: r.component_id for r in groups.collect()}

    shingles = {i: {tuple(w[k : k + 4]) for k in range(len(w) - 3)} for i, w in ((i, t.split()) for i, t in rows)}
    expected = {i: i for i in shingles}
    for a in sorted(shingles):
        for b in sorted(shingles):
            if a < b and 100 * len(shingles[a] & shingles[b]) >= 85 * len(shingles[a] | shingles[b]):
                low, high = sorted((expected[a], expected[b]))
                expected = {i: low if c == high else c for i, c in expected.items()}
    assert found == expected


def test_repeats(docs, texts):
    seen, expected = set(), {}
    for k in sorted(texts):
        w, gone = SPACE_WORD.findall(texts[k] or ""), set()
        for i in range(len(w) - 19):
            run = tuple(w[i : i + 20])
            gone |= set(range(i, i + 20)) if run in seen else set()
            seen.add(run)
        expected[k] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in repeats.without_repeats(docs).collect()}
    assert got == expected


def test_repeats_in_random_texts(spark):
    """Few different words, so that copies meet unlike surroundings, runs and overlaps of their own."""
    draw = random.Random(5)
    passages = [[draw.choice("abcdefgh") for _ in range(draw.randrange(15, 400))] for _ in range(12)]
    texts = {}
    for k in range(120):
        parts = [draw.choice(passages) if draw.random() < 0.6 else [draw.choice("abcdefgh")] * draw.randrange(40) for _ in range(draw.randrange(5))]
        cuts = [p[draw.randrange(5) : len(p) - draw.randrange(5)] for p in parts]
        texts[k] = " ".join(w for p in cuts for w in p)
    seen, want = set(), {}
    for k, text in texts.items():
        w, gone = text.split(), set()
        for i in range(len(w) - 19):
            run = tuple(w[i : i + 20])
            gone |= set(range(i, i + 20)) if run in seen else set()
            seen.add(run)
        want[k] = " ".join(x for i, x in enumerate(w) if i not in gone)
    rows = [(k, t) for k, t in texts.items()] + [(None, texts[0]), (500, texts[3]), (500, texts[3])]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r["doc_id"]: r["text"] for r in got if r["doc_id"] not in (None, 500)} == want
    assert [r["text"] for r in got if r["doc_id"] is None] == [texts[0]]
    assert [r["n_removed"] for r in got if r["doc_id"] == 500] == [len(texts[3].split()) if len(texts[3].split()) >= 20 else 0] * 2


def test_benchmark_overlap(spark, docs, texts, monkeypatch):
    items = {1: " ".join(_prose(2, 25)[3:]), 2: "A B", 3: None, 4: "$", 5: " ".join(_prose(777, 20))}
    word, windows = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), defaultdict(set)
    for k, t in items.items():
        w = word.findall((t or "").lower())
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[i : i + 10])].add(str(k))
    expected = {}
    for k, t in texts.items():
        w, hit, found = word.findall((t or "").lower()), set(), set()
        for run, ids in windows.items():
            for i in range(len(w) - len(run) + 1):
                if tuple(w[i : i + len(run)]) == run:
                    hit |= set(range(i, i + len(run)))
                    found |= ids
        expected[k] = (len(w), len(hit), sorted(found))
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for size in (1 << 20, 60):  # one block, then several
        monkeypatch.setattr(overlap, "BLOCK_BYTES", size)
        rows = overlap.benchmark_overlap(docs, table).collect()
        assert {r["doc_id"]: (r["n_words"], sum(h["end"] - h["start"] for h in r["hits"]), list(r["item_ids"])) for r in rows} == expected


def test_statistics_and_outliers(spark, docs, texts):
    got = {r["doc_id"]: r for r in quality.text_statistics(docs).collect()}
    for k, t in texts.items():
        w, lines = SPACE_WORD.findall(t or ""), [x for x in (t or "").split("\n") if SPACE_WORD.search(x)]
        runs = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        again = {j for i in range(len(w) - 4) if runs[tuple(w[i : i + 5])] > 1 for j in range(i, i + 5)}
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(again))
        assert tuple(got[k][c] for c in quality.COUNTS) == want, k
    rows = [(k, " ".join(_prose(k, 80 + k % 50)), "en", "s") for k in range(400)]
    rows += [(1000 + k, " ".join(x + "$%$" for x in _prose(k, 90)), "en", "s") for k in range(40)]
    verdicts = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r["doc_id"] for r in verdicts if not r["kept"]} == {1000 + k for k in range(40)}


def test_outliers_of_small_groups(spark):
    junk = lambda k: " ".join(x + "$%$" for x in _prose(k, 90))
    rows = [(k, " ".join(_prose(k, 80 + k % 50)), "en", "large") for k in range(300)]
    rows += [(1000 + k, " ".join(_prose(300 + k, 90)), *group) for k, group in enumerate([("en", "small"), ("de", "large"), (None, None)] * 10)]
    rows += [(2000 + k, junk(k), *group) for k, group in enumerate([("en", "small"), ("de", "large"), (None, None)])]
    verdicts = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(verdicts) == len(rows) and all(r["distance"] is not None for r in verdicts)
    assert {r["doc_id"] for r in verdicts if not r["kept"]} == {2000, 2001, 2002}


def test_shards(docs, texts):
    rows = shards.shard_plan(docs, 5).collect()
    size, slots = Counter(), defaultdict(list)
    for r in rows:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len(texts) and set(slots) <= set(range(5))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(len((t or "").encode()) for t in texts.values())
    assert max(size.values()) <= sum(size.values()) / 5 + 2 * largest


def test_shards_are_cut_where_they_are_widest(spark):
    rows = [(k, "x" * 2 ** (k // 2 % 8), "de" if k % 2 else "en", "s") for k in range(320)]
    tree = shards.build_tree(shards._rows(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")), 8)
    # Once each side has one language, only the text sizes differ.
    assert [level["dim"] for level in tree.levels] == [[0], [2, 2], [2, 2, 2, 2]]


def test_mix(spark):
    rows = [(k, f"s{k % 4}" if k % 5 else None, (k * 37) % 400) for k in range(1, 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets = mixing.source_targets(mixing.ranked_weights(docs, (3, 1, 2)), 1.5, 2.0)
    first, second = ({r["doc_id"]: r for r in mixing.balanced_mix(docs, targets).collect()} for _ in range(2))
    assert first == second and len(first) == len(rows)
    taken, target = Counter(), {}
    for r in first.values():
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert r["copies"] <= 2
    assert all(abs(taken[s] - t) < 400 for s, t in target.items())
    assert abs(sum(target.values()) - 1.5 * sum(r[2] for r in rows)) < 1


def test_urls(spark):
    cases = {
        "https://A.Example.org/es/1?x": "block", "http://example.org/en/2": "allow", "https://cheap-pills.example.net/": "block",
        "https://freedom.example.net/a": "allow", "http://free.example.net/bonus": "block", "x": "allow", None: "allow",
    }
    pages = spark.createDataFrame([(k,) for k in cases], "url string")
    judged = urls.judge_urls(pages, {"org/": "allow", "example.org/es/": "block"}).collect()
    assert {r["url"]: r["verdict"] for r in judged} == cases


def test_secrets():
    # Made-up credentials.
    text = 'K = "aB3dE5gH7jK9"\ndb_password = K\nname: foo\npassword: hunter22'
    assert secret_scan.find_secrets(text) == [("named", 5, 17), ("assign", 45, 63)]
    assert secret_scan.find_secrets("the token: is x") == []


def test_secrets_are_read_to_their_end():
    # Made-up credentials.
    cases = {
        "DB_PWD=p@55w0rd!xYz9 # old": "p@55w0rd!xYz9", "Note: DB_PWD=p@55w0rd!xYz9; next": "p@55w0rd!xYz9",
        r'{"passphrase": "aB3\"dE5\\gH7"}': r'aB3\"dE5\\gH7', 'x = connect(pwd="aB3dE5gH7!")': "aB3dE5gH7!",
        "https://example.com/a?pwd=aB3dE5gH7!&page=2": "aB3dE5gH7!", r'c = "Server=a\\b;Pwd=aB3dE5gH7!"': "aB3dE5gH7!",
        "f(pwd=aB3dE5gH7!)": "aB3dE5gH7!", 'password = "abcdefg!H7jK9"': "abcdefg!H7jK9",
        "db_pwd = ${DB_PASSWORD_1}": None, 'db_pwd = os.getenv("DB_PASSWORD")': None,
    }
    for text, secret in cases.items():
        assert [text[a:b] for kind, a, b in secret_scan.find_secrets(text) if kind == "named"] == [secret] * bool(secret), text


def test_secrets_in_the_syntax_of_many_languages():
    value = "aB3dE5gH7!kL9"  # A made-up credential.
    texts = [
        f'db_pwd = """{value}"""', f"pwd=`{value}`", f"<pwd>{value}</pwd>", f'<add key="DbPwd" value="{value}"/>', f"- name: DB_PWD\n  value: {value}",
        f"pwd: |\n  {value}\nuser: anna", f'char pwd[] = {{"{value}"}};', f'db_pwd = ["x", "{value}"]', f'login = {{"pwd": "{value}"}}',
        f'db_pwd = K\nK = "{value}"', f'A = B\ndb_pwd = A\nB = "{value}"', f'A = "{value}"\nB = A\nA = B\npwd = B',
    ]
    for text in texts:
        assert [text[a:b] for _, a, b in secret_scan.find_secrets(text)] == [value], text
    joined = f'pwd = "{value[:5]}" + \'{value[5:]}\''
    assert secret_scan.find_secrets(joined) == [("named", 7, len(joined) - 1)]
    for text in [f'colour = "{value}"', f"<colour>{value}</colour>", 'pwd = {"user": "anna"}', "pwd: |\n  ask the office for it", "pwd = A\nA = pwd"]:
        assert secret_scan.find_secrets(text) == [], text


def _plain_spans(text, kinds):
    return [(kind, *m.span()) for kind, pattern, fits in kinds for m in re.finditer(pattern, text) if fits(m)]


def _luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_fixed_patterns_on_random_texts():
    """Made-up texts; the patterns in the library are written for speed, these for reading."""
    secrets = [
        ("assign", r"""(?ia:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    personal = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    draw, seen = random.Random(3), Counter()
    parts = ["password", "PASSWD", "Secret", "to\u212aen", "token", "api_key", "apikey", '"', "'", " ", ":", "=", "\n", "x9+/", "abcdef", "AKIA", "ABCDEFGH12345678", "0123456789abcdef"]
    parts2 = ["@", ".", "a.b", "-", "+", "+1", " ", "(", ")", "0", "7", "12", "255", "256", "0001", "10.0.", "7.255", ".1.2", "4111 1111 1111 1111", "555-1234", "example", ".com", "%", "é", "\u0663"]
    for _ in range(6000):
        text = "".join(draw.choices(parts, k=12))
        want = _plain_spans(text, secrets)
        assert sorted(s for s in secret_scan.find_secrets(text) if s[0] != "named") == sorted(want), text
        seen.update(s[0] for s in want)
        text = "".join(draw.choices(parts2, k=14))
        want = _plain_spans(text, personal)
        assert personal_data.find_by_pattern(text) == want, text
        seen.update(s[0] for s in want)
    assert len(seen) == 7 and min(seen.values()) > 20


def test_personal_data_model_on_held_out_passages():
    # Made-up people.
    lines = []
    for k in range(200):
        name = _word(k).translate(str.maketrans("0123456789", "ghijklmnop"))
        lines.append(f"you can write to {name}.{k}@mail{k % 9}.example.com before the end of this week")
        lines.append(f"in the evening you can ring +1 ({200 + k}) 555-{1000 + k} and ask for the manager")
    model = personal_data.train(lines[:300])
    held_out = personal_data.examples(lines[300:], seed=3)
    right = sum(sorted((a, b) for _, a, b in model.find(t)) == sorted(spans) for t, spans in held_out)
    assert right >= 0.9 * len(held_out)
    # A long list is one stretch: what is found doesn't depend on where an entry stands in it.
    entry = "ring +1 (212) 555-1000 and ask; "
    found = model.find(entry * 150)
    assert len(found) >= 148 and {(entry * 150)[a:b] for _, a, b in found} == {"+1 (212) 555-1000"}


def test_line_blocks(spark):
    shared = [" ".join(_prose(500 + k, 12)) for k in range(4)]
    rows = [(1, "\n".join(["own one", *shared])), (2, "\n".join(["own two", *shared[:2], "between", *shared[2:]])), (3, None), (4, "own two")]
    got = {r["doc_id"]: (r["n_lines"], r["n_removed"], r["text"]) for r in line_blocks.without_common_blocks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (5, 0, rows[0][1]), 2: (6, 4, "own two\nbetween"), 3: (0, 0, None), 4: (1, 0, "own two")}


def _without_blocks(spark, rows):
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    return {r["doc_id"]: r["text"] for r in line_blocks.without_common_blocks(docs).collect()}


def test_line_blocks_of_lines_that_very_many_documents_have(spark):
    long = " ".join(_prose(600, 25))
    rows = {k: f"a heading\nown {k}" for k in range(80)} | {100: "a heading\nits second line"}
    rows |= {k: f"own {k}\nits second line" for k in range(101, 180)} | {180: "own 180\na heading\n\nits second line"}
    rows |= {k: f"own {k}\n{long}" for k in range(200, 280)}
    want = rows | {180: "own 180\n"} | {k: f"own {k}" for k in range(201, 280)}
    assert _without_blocks(spark, rows) == want


def test_line_blocks_whose_lines_first_stand_in_different_documents(spark):
    rows = {1: "heading\nown 1", 2: "own 2\nlicense", 3: "own 3\nheading\nlicense", 4: "own 4\nheading\nlicense"}
    assert _without_blocks(spark, rows) == rows | {4: "own 4"}


def _rise(places):
    """Longest rising choice of (here, there) pairs, each from the latest that fits."""
    best = []
    for i, (_, there) in enumerate(places):
        longest = max((len(best[j]) for j in range(i) if places[j][1] < there), default=0)
        best.append(next((best[j] for j in reversed(range(i)) if len(best[j]) == longest and longest), []) + [places[i]])
    longest = max(map(len, best), default=0)
    return next((b for b in reversed(best) if len(b) == longest), [])


def test_line_blocks_against_a_plain_patience_diff(spark):
    draw, rows = random.Random(11), {}
    for k in range(150):  # lines of a small vocabulary: moved, repeated and interleaved blocks
        rows[k] = "\n".join(draw.choice(["", *"abcdefghijklmnopqrstuvwxyz"]) for _ in range(draw.randrange(30)))
    rows[200] = "\n".join(["one", "two", "three", "four", "five"])
    rows[201] = "\n".join(["four", "five", "own", "one", "two", "three"])  # the shorter block was moved: it stays
    first, want = {}, {}
    for k, text in rows.items():
        lines = text.split("\n")
        full = [i for i, x in enumerate(lines) if x]
        pairs = [(lines[i], lines[j]) for i, j in zip(full, full[1:])]
        uses, shared = Counter(pairs), defaultdict(list)
        for at, pair in enumerate(pairs):
            name = (pair, pairs[:at].count(pair))
            holder, there, once = first.setdefault(name, (k, at, uses[pair] == 1))
            if holder != k:
                shared[holder].append((at, there, once and uses[pair] == 1))
        gone = set()
        for found in shared.values():
            anchors = _rise([(a, b) for a, b, once in found if once])
            between = [(a, b) for a, b, once in found if not once and all((a < x) == (b < y) for x, y in anchors)]
            gone |= {i for a, _ in anchors + _rise(between) for i in full[a : a + 2]}
        want[k] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    assert want[201] == "four\nfive\nown"
    assert _without_blocks(spark, rows) == want


def test_empty_tables(docs):
    none = docs.limit(0)
    assert ngram_join.near_duplicates(none).count() == 0
    assert repeats.without_repeats(none).count() == 0
    assert quality.quality_verdicts(none).count() == 0
    assert shards.shard_plan(none, 3).count() == 0
    assert line_blocks.without_common_blocks(none).count() == 0
