"""Tests for detecting license notices and their positions using only built-in Spark functions."""

import pytest

from feeline.llm import jobs
from feeline.llm.jobs_sql import CORE_LICENSE_MENTIONS
from feeline.llm.license_templates import LicenseTemplate
from feeline.llm.licenses import find_licenses
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_documents_df,
    collect_sorted,
    read_sample_texts,
    write_tables,
)


def test_core_mentions_match_reference_sql(spark, tmp_path, data_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        *read_sample_texts(data_dir),
        "cc by nc CC-BY-NC cc cc by by nc, under\nthe_MIT license",
        "mit license under the",
        "the mit license; Apache License, Version 2.0; apache license version 20",
        "under the mİt license under the mit licenseé by nc cc by",
    ]
    input_dir = write_tables(tmp_path, documents=make_document_table(texts))
    findings_df = jobs.license_findings(spark, input_dir).drop("labels", "score")
    assert_matches_sql(findings_df, CORE_LICENSE_MENTIONS, input_dir)


def test_long_notices_tolerate_rewording_but_require_mandatory_phrases(spark, tmp_path):
    grant = "Permission is hereby granted, free of charge, to {} obtaining a copy of this software"
    terms = (
        " and associated documentation files (the Software), to deal in the Software {}"
    )
    texts = [
        grant.format("any person") + terms.format("without restriction"),
        grant.format("each and every one") + terms.format("without restriction"),
        grant.format("any person") + terms.format("with restriction"),
        "GNU General Public License, version 3. Licensed under CC BY-NC 4.0.",
        "GNU Lesser General Public License",
    ]
    input_dir = write_tables(tmp_path, documents=make_document_table(texts))
    rows = collect_sorted(jobs.license_findings(spark, input_dir))
    assert [row["labels"] for row in rows] == [
        "mit",
        "mit",
        "",
        "cc-by-nc,gpl-3",
        "lgpl",
    ]
    assert 1 == rows[0]["score"] > rows[1]["score"] > 0.8 > rows[2]["score"] == 0


def test_custom_templates(spark):
    templates = [
        LicenseTemplate("k", "{kopy}"),
        LicenseTemplate("twice", "do {as as} you like"),
    ]
    text = "\N{KELVIN SIGN}opy Kopy as as as you like"
    findings_df = find_licenses(make_documents_df(spark, [text]), templates)
    matches = [
        (match["start"], match["label"])
        for match in collect_sorted(findings_df)[0]["licenses"]
    ]
    assert matches == [(1, "k"), (2, "twice"), (3, "twice")]
    with pytest.raises(ValueError, match="mandatory phrase"):
        find_licenses(findings_df, [LicenseTemplate("none", "no braces")])


def test_plan_has_no_python_udfs_or_shuffles(spark, data_dir):
    findings_df = jobs.license_findings(spark, str(data_dir / "sf0.001"))
    plan = findings_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
