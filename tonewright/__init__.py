"""Text classification on Spark: clean labelled reviews, train classifiers and compare them."""

from tonewright.operators.corpus import labelled_corpus, prepare_corpus, with_terms
from tonewright.operators.evaluation.curves import (
    area_under_pr,
    area_under_roc,
    curve_areas,
)
from tonewright.operators.experiments.comparison import compare_models, run_experiments
from tonewright.operators.experiments.resumable import resume_comparison
from tonewright.operators.features.hashing import fit_idf, tfidf_features
from tonewright.operators.features.kinds import TermCountFeatures, TfIdfFeatures
from tonewright.operators.features.vocabulary import build_vocabulary, tf_features
from tonewright.operators.models.catalog import FromEstimator
from tonewright.operators.models.forest import fit_forest
from tonewright.operators.models.linear import fit_logistic, fit_svm
from tonewright.operators.models.naive_bayes import fit_naive_bayes
from tonewright.operators.models.store import ModelSet
from tonewright.operators.models.updates import StoredNaiveBayes
from tonewright.operators.sampling import train_test_split
from tonewright.plans.files import compare_files
from tonewright.sources.reports import write_results
from tonewright.sources.text_files import read_labeled, read_lines

__all__ = [
    "FromEstimator",
    "ModelSet",
    "StoredNaiveBayes",
    "TermCountFeatures",
    "TfIdfFeatures",
    "area_under_pr",
    "area_under_roc",
    "build_vocabulary",
    "compare_files",
    "compare_models",
    "curve_areas",
    "fit_forest",
    "fit_idf",
    "fit_logistic",
    "fit_naive_bayes",
    "fit_svm",
    "labelled_corpus",
    "prepare_corpus",
    "read_labeled",
    "read_lines",
    "resume_comparison",
    "run_experiments",
    "tf_features",
    "tfidf_features",
    "train_test_split",
    "with_terms",
    "write_results",
]
