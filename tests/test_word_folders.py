from tessera.plans.prose import count_words_in_folders, distinct_words_estimate


def test_words_in_text_files(spark, tmp_path):
    for folder, text in {"a": "x  y\r\n\nx\n", "01": "x\r", "1": "z"}.items():
        (tmp_path / f"folder={folder}").mkdir()
        (tmp_path / f"folder={folder}" / "part.txt").write_bytes(text.encode())
    got = {r["word"]: (r["n"], r["sources"]) for r in count_words_in_folders(spark, str(tmp_path)).collect()}
    assert got == {"x": (3, 2), "y": (1, 1), "": (2, 1), "z": (1, 1)}


def test_a_source_with_blank_lines_only_has_no_words(spark, tmp_path):
    rows = [("blank", 1, ""), ("words", 1, "a b")]
    spark.createDataFrame(rows, "source string, line_no long, line string").write.parquet(str(tmp_path / "prose_lines.parquet"))
    got = {r["source"]: r["distinct_words"] for r in distinct_words_estimate(spark, str(tmp_path)).collect()}
    assert got["blank"] == 0 and round(got["words"]) == 2
