import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from sheetmill.llm.language_model import LanguageModel
from sheetmill.llm.model_files import read_arrays, write_arrays
from sheetmill.llm.quality import QualityModel, fit_quality
from sheetmill.llm.toxicity import ToxicityModel, fit_toxicity
from tests.llm.building import EDGE_CASE_TEXTS, documents, generate_text

# Every third text ends in made-up placeholders for toxic terms.
TEXTS = [generate_text(n, 60) + " grök snarg" * (n % 3 == 0) for n in range(60)]
UNSEEN_TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(100, 60),
    generate_text(101, 60) + " grök",
]


@pytest.mark.parametrize("examples", [0, len(TEXTS)])
def test_classifier_save_and_load_preserves_predictions(spark, tmp_path, examples):
    rows = [(n, int(n % 3 > 0), int(n % 3 == 0)) for n in range(examples)]
    labels_df = spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int")
    train_df = documents(spark, TEXTS)
    unseen = pa.array(UNSEEN_TEXTS)

    quality = fit_quality(train_df, labels_df, neighbours=4)
    quality.save(spark, path := str(tmp_path / "quality"))
    assert QualityModel.load(spark, path).vote(unseen) == pytest.approx(
        quality.vote(unseen)
    )

    toxicity = fit_toxicity(train_df, labels_df, neighbours=4)
    toxicity.save(spark, path := str(tmp_path / "toxicity"))
    results = ToxicityModel.load(spark, path).judge(unseen).to_pylist()
    assert results == toxicity.judge(unseen).to_pylist()
    assert results[-1]["terms"] == (["grök"] if examples else [])


@pytest.mark.parametrize("texts", [[], TEXTS], ids=["empty", "trained"])
def test_language_model_save_and_load_preserves_scores(spark, tmp_path, texts):
    params = {
        "classes": 4,
        "hash_bits": 10,
        "templates": [[1], [1, 3]],
        "broadcast_tokens": 50,
    }
    model = LanguageModel.fit(documents(spark, texts), phases=1, **params)
    model.save(spark, str(tmp_path))
    expected, actual = (
        sorted(lm.score(documents(spark, UNSEEN_TEXTS)).collect())
        for lm in (model, LanguageModel.load(spark, str(tmp_path)))
    )
    assert list(map(tuple, actual)) == [pytest.approx(tuple(row)) for row in expected]


def test_rejects_overwrite_and_model_type_mismatch(spark, tmp_path):
    write_arrays(spark, path := str(tmp_path / "model"), "quality", labels=[1, 0])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_arrays(spark, path, "quality", labels=[0])
    with pytest.raises(ValueError, match="no toxicity model"):
        ToxicityModel.load(spark, path)
    assert read_arrays(spark, path, "quality")["labels"].tolist() == [1, 0]
