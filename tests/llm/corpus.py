"""Small test corpora. All texts, including the credentials and the malformed markup, are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import create_df

SYLLABLES = {
    "en": "th er an in on ed ing st wh ou ly sh".split(),
    "de": "sch ung ei ch ß ü keit ge pf tz en ä".split(),
    "ru": "то ни ра ко ст ов ия ж ы ще ль по".split(),
}
# Input columns whose names collide with an operator's output or intermediate columns.
CONFLICTING_COLUMNS = "kept score host path row page size node bucket probability secrets ids offset rule Quality a.b".split()

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    | {"n_chars": pa.int64()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}


def generate_text(rng: Random, num_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def junk(rng: Random, num_words: int) -> str:
    corrupt_word = rng.choice(
        [
            lambda word: f"{word}###",
            lambda word: f"{word.upper()}!!",
            lambda word: f"{word} " * 6,
        ]
    )
    return " ".join(map(corrupt_word, generate_text(rng, num_words).split()))


def documents(spark, texts):
    return create_df(spark, enumerate(texts), "doc_id long, text string")


def write_corpus(output_dir, tables):
    """Write all tables as Parquet, leaving omitted ones empty. Add the conflicting columns to documents and pages."""
    for name, columns in SCHEMAS.items():
        extra_columns = dict.fromkeys(
            CONFLICTING_COLUMNS if name in ("documents", "pages") else (), "x"
        )
        schema = pa.schema(columns | dict.fromkeys(extra_columns, pa.string()))
        rows = [row | extra_columns for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def build_adversarial_corpus():
    rng = Random(1)
    question = generate_text(rng, 30)
    base_text = generate_text(rng, 300)
    edge_cases = [
        *(
            None,
            None,
            "",
            " \t\n",
            "\n",
            "a",
            "12 34",
            "😀",
            "\0",
            "İ ſ \u212a ß e\u0301",
            "x\xa0y\u2003z\x1cw\x85v",
        ),
        *(
            "<|endoftext|> it's",
            "same\nsame\n \n \nsame\r\nsame",
            "w " * 9,
            "a" * 50_000,
            "$" * 3000 + "x",
        ),
        *("é token = 'abcdefabcdefabcdef' AKIA" + "A1" * 7, "api_key=AKIA" + "B" * 16),
        "PassWD:short,ſecret=aaaaaaaaaaaaaaaa",
        *(
            question,
            f"«{question.upper()}»",
            question.replace(" ", ",\n") + " " + base_text,
            "Two words",
            "two",
            "words",
        ),
        *(base_text, base_text, base_text + " more", generate_text(rng, 60_000)),
    ]
    clean_rows = [
        (generate_text(rng, rng.randint(20, 90), lang), lang)
        for lang in list(SYLLABLES) * 15
    ]
    rows = [
        *((text, None) for text in edge_cases),
        *clean_rows,
        *((junk(rng, 40), "en") for _ in range(15)),
    ]
    docs = [
        {
            "doc_id": i - 3,
            "text": text,
            "lang": lang,
            "source": rng.choice(["a", "b", None]),
            "n_chars": None,
        }
        for i, (text, lang) in enumerate(rows)
    ]
    labels = [
        {
            "doc_id": doc["doc_id"],
            "quality": int(i < len(clean_rows)),
            "toxic": rng.choice([0, 0, 1, None]),
        }
        for i, doc in enumerate(docs[len(edge_cases) :])
    ]
    urls = [
        None,
        "",
        "example.net/en/",
        "x://",
        "HTTP://A.Example.NET",
        "http://a.example.net/en/?q=/de/#x",
    ]
    urls += [
        "http://badexample.net/en/",
        "http://İ.org/fr/a://b",
        "ftp://net/\n/x",
        "http://example.com:80/de/",
    ]
    pages = [
        None,
        "",
        "<article><p>a &amp;\n b</article>",
        f"<article>{'<p>line</p>' * 20_000}</article>",
    ]
    benchmark_texts = [None, "", "?", "two WORDS", question]
    return {
        "documents": docs + docs[-20:-18],
        "labels": [
            *labels,
            labels[0],
            {"doc_id": 10**9, "quality": 0, "toxic": 1},
            {"doc_id": 0},
        ],
        "benchmark": [
            {"item_id": i, "text": text} for i, text in enumerate(benchmark_texts * 3)
        ],
        "pages": [
            {"page_id": i, "url": url, "html": pages[i % 4]}
            for i, url in enumerate(urls)
        ]
        * 2,
    }
