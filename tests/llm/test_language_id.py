import zlib
from collections import Counter

import numpy as np

from fleetloom.llm.language_id import fit_centroids, identify_languages
from fleetloom.llm.queries import predicted_languages
from tests.compare import collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

# Synthetic transliteration that gives one language a second script.
LATIN_TO_CYRILLIC = str.maketrans(
    "abcdefghijklmnopqrstuvwxyz", "абцдефгхийклмнопярстувшжыз"
)


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    predictions = {
        row.doc_id: row for row in predicted_languages(spark, medium_dir).collect()
    }
    labels = {doc_id: lang for doc_id, _, lang in read_table_rows(medium_dir)}
    assert {n: row.held_out for n, row in predictions.items()} == {
        n: zlib.crc32(str(n).encode()) % 5 == 0 for n in labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == labels[n]
                for n, row in predictions.items()
                if row.held_out
            ]
        )
        > 0.95
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_handles_multiple_scripts_label_noise_and_edge_cases(spark):
    training = [
        (n, generate_text(n, lang=lang), lang)
        for n in range(100)
        for lang in ("en", "de")
    ]
    training += [
        (n, generate_text(n, lang="de").lower().translate(LATIN_TO_CYRILLIC), "de")
        for n in range(40)
    ]
    training += (
        [(n, generate_text(n), "de") for n in range(200, 208)]
        + make_edge_case_rows()[:3]
        + [(0, "Unlabelled words", None)]
    )
    model = fit_centroids(documents(spark, training, "language", "draw"))
    assert model.languages == ["de", "en"]
    assert {model.predict(generate_text(n))[0] for n in range(300, 400)} == {"en"}
    language, similarity, _ = model.predict(
        generate_text(300, lang="de").lower().translate(LATIN_TO_CYRILLIC)
    )
    assert language == "de" and similarity > 0.9
    assert (
        model.predict("Αυτό το κείμενο είναι σε άλλη γλώσσα")[2]
        and not model.predict(generate_text(301, 500))[2]
    )

    predictions = collect_rows(
        identify_languages(documents(spark, make_edge_case_rows(), "score"), model)
    )
    assert Counter(row[0] for row in predictions) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    by_id = {row[0]: row[1:] for row in predictions}
    assert {n for n, row in by_id.items() if row == ("und", 0.0, True)} == {
        1,
        2,
        3,
        2**62,
    }
    assert [by_id[n][0] for n in (8, 10, 11, None, -(2**62))] == ["en"] * 4 + ["de"]


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_centroids(documents(spark, []))
    assert model.predict("Some words") == ("und", 0.0, True)
    assert identify_languages(documents(spark, []), model).count() == 0
