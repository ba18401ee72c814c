"""A small dataset of edge-case rows. All texts, records and malformed values are synthetic."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from inkprint.schema import MEASURES

FATHA = "\N{ARABIC FATHA}"
DAMMA = "\N{ARABIC DAMMA}"
KASRA = "\N{ARABIC KASRA}"
TANWEEN = "\N{ARABIC FATHATAN}\N{ARABIC DAMMATAN}\N{ARABIC KASRATAN}"
TATWEEL = "\N{ARABIC TATWEEL}"
NBSP = "\N{NO-BREAK SPACE}"
QUESTION = "\N{ARABIC QUESTION MARK}"
ELLIPSIS = "\N{HORIZONTAL ELLIPSIS}"
SUPPLEMENT_LETTER = chr(0x0750)
EXTENDED_LETTER = chr(0x08A0)

FIRST_ID = 10_000_000_000
START = datetime(2026, 3, 2, 23, 20, tzinfo=UTC)

WORDS = (
    "كتب كتاب الكتاب والكتابات قلم درس هنا مكتوب يكتب في إلى مدرسة للدرس و Data".split()
)

TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\v\f",
    "a  B ",
    " a",
    "كتب",
    "كتب " * 40,
    "x" * 10,
    "\N{GRINNING FACE}" * 11,
    f"كتاب{NBSP}قلم\N{IDEOGRAPHIC SPACE}درس\x85هنا\x1cكتب\N{ZERO WIDTH SPACE}قلم",
    f"أحمد إلى آخر ٱسم مدرسة ك{FATHA}ت{TATWEEL * 3}ب كتاب{TANWEEN} ف{KASRA}ي",
    "الى الكت الكتب والكت والكتب للكت للكتب بالات كتات كتبات الكتات والكتبهم فالان",
    f"كتاب، قلم{QUESTION} ١٢٣ 456 كتxاب {SUPPLEMENT_LETTER * 2} كت{EXTENDED_LETTER}اب",
    "ﻛﺘﺎﺏ ﷺ ﻷن ﬁne ½ e\N{COMBINING ACUTE ACCENT} ا\N{ARABIC HAMZA ABOVE}كل",
    f". ! ? {QUESTION} \N{DEVANAGARI DANDA} {ELLIPSIS}...",
    f"مكتوب. كتاب مكتوب مكتوب!قلم.مكتوب{QUESTION} {NBSP}. درس\nهنا 3.14 {ELLIPSIS} كتب.",
    f"ي{DAMMA}كت{KASRA}ب. ت{DAMMA} ب{KASRA}. وم{DAMMA}{KASRA}! ن{KASRA}{DAMMA}? ك{DAMMA}ت{KASRA}",
    'it\'s \N{LEFT SINGLE QUOTATION MARK}x\N{RIGHT SINGLE QUOTATION MARK} "y" `z`',
    f"HTTPS://www.a.b xhttp://c ftp://d{NBSP}WwW.e www. http:// httpſ://f",
    "a " + "b" * 126,
    "قصير. " * 8 + "هذه جملة طويلة بما يكفي. " * 9,
    " ".join(f"كلمة{'ب' * (i % 7)}{'.' * (i % 9 == 0)}" for i in range(3_000)),
    "في إلى و",
]

STOP_WORDS = [
    None,
    "",
    " ",
    "في",
    "في",
    f"ف{KASRA}ي",
    f"إلى{NBSP}",
    "،",
    "Data",
    "درس",
    "a b",
]

LEXICON = [
    ("كتاب", 1, "noun", "n", "s", "na", f"ك{KASRA}تاب"),
    ("كتاب", 1, "noun", "n", "s", "na", f"ك{KASRA}تاب"),
    ("كتب", 3, "noun", "nom", "p", "p", "كتاب"),
    ("كتب", 2, "verb", "na", "s", "a", "كتب"),
    ("كتب.", 1, "noun_prop", "nominative", None, "p", None),
    ("مكتوب", 1, "verbal_noun", "g", "s", "p", "ﻛﺘﺐ  أصل"),
    ("هنا", -1, "adverb", None, None, None, FATHA),
    ("قلم", 1, None, None, None, None, ""),
    ("قلم", 2, "noun", "n", "s", "p", "أقلام"),
    ("مدرسة", 1, "Noun", "N", "S", "P", None),
    ("في", 1, "prep", "na", "na", "na", "في"),
    ("", 1, "noun", "n", "s", "p", "فراغ"),
    (" ", 1, "noun", "n", "s", "p", "فراغ"),
    (".", 1, "adv_rel", "n", "s", "p", "نقطة"),
]

NUMERIC_EDGE_CASES = [
    None,
    "",
    "NaN",
    "Infinity",
    "-inf",
    "n/a",
    "0,5",
    "١٢",
    "1f",
    "0x1p3",
    "1e999",
    "1\n",
]
NUMERIC_EDGE_CASES += [" 2 ", "+3", "-0", "4.", ".5", "1E-2", "7"]

CLEAN_TEXTS = [
    None,
    "",
    " ",
    " outer  spaces ",
    'a "quoted", text',
    '"',
    '""',
    "back\\slash\\",
]
CLEAN_TEXTS += ["line\nbreak", "cr\r\nlf\rend\r", "#hash", f"ÉCOLE école{NBSP}x\tÉcole"]
CLEAN_TEXTS += ['\\"', "\n", 'nul"\0']

MALFORMED_PAYLOADS = [
    None,
    "",
    "17",
    "null",
    "upload failed",
    '[{"text": "كتاب قلم"}]',
    '{"text": "كتاب قلم", "label": 1',
    '{"text": "كتاب قلم"} and more',
    '{"text": "كتاب قلم"}]',
    '{"text": "كتاب قلم"},{"_seal": 0}]',
    '{"text": "كتاب قلم",}',
    "{'text': 'كتاب قلم'}",
    '{"text": "كتاب قلم", "x": NaN}',
    '{"text": "كتاب\n, "label": 1}',
    '{"text": "\\q"}',
]
EDGE_CASE_PAYLOADS = [
    "{}",
    ' {"label": 0, "text": "كتاب قلم"} \n',
    '{"Text": "كتاب قلم", "meta": {"text": "x", "label": [1]}}',
    '{"text": null, "label": null}',
    '{"text": 12, "source_model": true, "generation_method": [1,"a"]}',
    '{"text": "12", "label": "1"}',
    '{"text": {"a":"كتاب قلم"}, "label": 1.0}',
    '{"text": "{كتاب} قلم", "label": 3000000000}',
    '{"label": {"text": 1}, "text": "true كتاب قلم"}',
    '{"text": "كتاب قلم", "label": -7, "_seal": "x"}',
]


def sentence(rng: random.Random) -> str:
    return " ".join(rng.choices(WORDS, k=rng.randint(1, 9))) + rng.choice(".!? ")


def build_tables() -> dict[str, pa.Table]:
    rng = random.Random(7)
    random_texts = [
        " ".join(sentence(rng) for _ in range(rng.randint(1, 14))) for _ in range(30)
    ]
    texts = [*TEXTS, *TEXTS, *random_texts]
    return {
        "raw_by_polishing": _build_raw_table(
            texts, ["original", "allam", "jais", "llama", "openai"]
        ),
        "raw_from_title": _build_raw_table(texts[3:], ["openai", "original", "jais"]),
        "raw_from_title_and_content": _build_raw_table(texts[-1:], ["original"]),
        "abstracts": _build_abstracts(rng, texts),
        "sentence_vectors": _build_sentence_vectors(rng, len(texts)),
        "stop_words": pa.table({"word": STOP_WORDS}),
        "morph_lexicon": _table(
            LEXICON, "token analysis_rank:int32 pos cas num voice lemma"
        ),
        "feature_rows": _build_feature_rows(rng, [*CLEAN_TEXTS * 3, *random_texts]),
        "stream_inbox": inbox(
            [*MALFORMED_PAYLOADS, *EDGE_CASE_PAYLOADS, *records(texts)]
        ),
        "stream_outputs": _build_stream_outputs(rng),
        "model_scores": _build_model_scores(rng),
        "run_log": _build_run_log(),
    }


def write(output_dir: Path, tables: Mapping[str, pa.Table]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def records(texts: Sequence[str | None]) -> list[str]:
    return [
        json.dumps(
            {"text": text, "label": i % 2, "source_model": "jais"},
            ensure_ascii=i % 3 == 0,
        )
        for i, text in enumerate(texts)
    ]


def inbox(payloads: Sequence[str | None]) -> pa.Table:
    rows = [
        (FIRST_ID + i, START - timedelta(hours=i), p) for i, p in enumerate(payloads)
    ]
    return _table(rows, "file_no:int64 written_at:instant payload")


def _table(rows: Sequence[Sequence], columns: str) -> pa.Table:
    type_aliases = {
        "instant": pa.timestamp("us", "UTC"),
        "vector": pa.list_(pa.float32()),
    }
    fields = []
    for column in columns.split():
        name, _, dtype = column.partition(":")
        fields.append(
            (name, type_aliases.get(dtype) or pa.type_for_alias(dtype or "string"))
        )
    return pa.table(
        [list(column) for column in zip(*rows, strict=True)], pa.schema(fields)
    )


def _build_raw_table(texts: Sequence[str | None], sources: Sequence[str]) -> pa.Table:
    columns = [
        f"{s}_abstract" if s == "original" else f"{s}_generated_abstract"
        for s in sources
    ]
    values = cycle(texts)
    rows = [
        (FIRST_ID + i, *(next(values) for _ in columns))
        for i in range(len(texts) // 4 + 1)
    ]
    return _table(rows, " ".join(["paper_id:int64", *columns]))


def _build_abstracts(rng: random.Random, texts: Sequence[str | None]) -> pa.Table:
    rows = [
        (
            FIRST_ID + i,
            text,
            rng.choice([0, 0, 0, 1, 1, 1, None, 2]),
            rng.choice(["human", "jais", "Jais", "", None]),
            rng.choice(["by_polishing", "from_title", "other", None]),
            rng.choice([FIRST_ID, FIRST_ID, -1, 5, None]),
        )
        for i, text in enumerate(texts)
    ]
    rows += [
        (-1, None, -1, "textless", None, 6),
        (-2, "one text", 3, "lonely", "from_title", 7),
    ]
    columns = (
        "text_id:int64 text label:int32 source_model generation_method journal_id:int64"
    )
    return _table(rows, columns)


def _build_sentence_vectors(rng: random.Random, n_texts: int) -> pa.Table:
    def sample_vector(size: int) -> list[float | None] | None:
        valid = [rng.gauss(0.5, 1) for _ in range(size)]
        invalid = [[value, *valid[1:]] for value in (math.nan, math.inf, None)]
        scaled = [[value * factor for value in valid] for factor in (1e30, 1e-30, 0.0)]
        return rng.choice(
            [valid] * 12 + invalid + scaled + [None, [], valid[1:], [*valid, 1.0]]
        )

    rows = [
        (FIRST_ID + i, sentence_no, sample_vector(16), sample_vector(12))
        for i in range(n_texts + 2)
        for sentence_no in range(-1, 17)
        if i % 11 and rng.random() < 0.9
    ]
    columns = "text_id:int64 sentence_no:int32 sentence_vec:vector cls_vec:vector"
    return _table(rows + rows[::3], columns)


def _build_feature_rows(rng: random.Random, texts: Sequence[str | None]) -> pa.Table:
    labels = cycle(
        ["1", "0", "1.0", " 0", "-1", "1", "ai", "0", "", "0.5", None, "+1e0", "-0"]
    )
    splits = cycle(["train", "val", "train", "test", "train"])
    rows = [
        (
            FIRST_ID + i,
            next(splits),
            text,
            next(labels),
            rng.choice(["human", " jais ", "", None]),
            *rng.choices(NUMERIC_EDGE_CASES, k=len(MEASURES) - 1),
            None,
        )
        for i, text in enumerate(texts)
    ]
    return _table(
        rows,
        "row_id:int64 split_name text_clean label model_name " + " ".join(MEASURES),
    )


def _build_stream_outputs(rng: random.Random) -> pa.Table:
    rows = []
    for batch_id, duration_s in enumerate([2.000005, 0, -3, 4000, 0.125, 1]):
        start_ts = START + timedelta(minutes=20 * batch_id)
        end_ts = start_ts + timedelta(seconds=duration_s)
        for _ in range(rng.randint(1, 9)):
            label = None if batch_id == 4 else rng.choice([0, 1, 1, None, 2])
            source = rng.choice(["human", "jais", None])
            rows.append(
                (7, rng.randint(0, 1), label, source, None, start_ts, end_ts, batch_id)
            )
    return _table(
        rows + rows[:3],
        "record_id:int64 predicted_label:int32 true_label:int32 source_model generation_method "
        "ingest_timestamp:instant output_timestamp:instant batch_id:int64",
    )


def _build_model_scores(rng: random.Random) -> pa.Table:
    scores = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 0.5, 0.5, 1e300, 1e-300]
    rows = [
        (
            i,
            rng.choice(["noisy", "Noisy"]),
            rng.choice(["val", "test", "other"]),
            rng.choice([0, 1, 1, None, 2]),
            rng.choice([0.0, 1.0, 1.0, -0.0, None, 0.5, math.nan]),
            rng.choice(scores),
            rng.choice(["human", "jais", None]),
            rng.choice(["from_title", None]),
        )
        for i in range(300)
    ]
    rows += [
        (1, "one class", "val", 1, 1.0, 0.9, None, None),
        (1, "Tied with it", "val", 0, 0.0, 0.1, None, None),
        (1, "always wrong", "test", 0, 1.0, 0.9, None, None),
    ]
    return _table(
        rows + rows[:20],
        "example_id:int64 model split_name label:int32 prediction:double score:double "
        "source_model generation_method",
    )


def _build_run_log() -> pa.Table:
    rows = [
        (1, "batch", math.nan, math.nan),
        (1, "batch", 0.5, 10.0),
        (2, "batch", 0.25, None),
        (3, "stream", 5.0, 0.0),
        (3, "stream", 5.0, 0.0),
        (3, "stream", 9.0, 7.0),
        (3, "stream", 12.0, math.nan),
        (4, "Batch", 0.01, 99.0),
    ]
    return _table(rows, "run_id:int64 run_kind elapsed_s:double proc_rps:double")
