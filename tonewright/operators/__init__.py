"""DataFrame operators for corpora, features, classifiers, evaluation and experiments.

Most take a *corpus*: a DataFrame with ``id``, ``label`` (0.0 negative, 1.0 positive) and ``terms``, as produced by
:func:`tonewright.operators.corpus.labelled_corpus`.
"""
