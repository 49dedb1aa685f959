"""Stages of the corpus pipeline."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.support import ODD_TEXTS, documents


def test_documents_stay_where_no_language_can_be_learned(spark):
    kept = corpus_pipeline.keep_known_languages(spark, documents(spark), "").orderBy("doc_id").collect()
    with_letters = [(i, t) for i, t in enumerate(ODD_TEXTS) if any(c.isalpha() for c in t or "")]
    assert [(r.doc_id, r.text) for r in kept] == with_letters
    assert {r.lang for r in kept} == {None}
