"""Raw catalogue files, flat report output and line unions."""

from pyspark.sql import functions as F

from canasta.sources import catalog, store_files


def test_catalogue_csv_files(spark, tmp_path):
    (tmp_path / "Categories.csv").write_text("1|QUESO\n2|ACEITES, GRASAS Y MANTECAS \n")
    (tmp_path / "ProductCategory.csv").write_text("v.Code_pr|v.code\n10|1\n10|1\n11|2\n12|\n")
    cats = catalog.read_categories_csv(spark, str(tmp_path / "Categories.csv"))
    links = catalog.read_links_csv(spark, str(tmp_path / "ProductCategory.csv"))
    assert links.count() == 4
    clean = sorted(map(tuple, catalog.clean_links(links, cats).collect()))
    assert clean == [(10, 1, "QUESO"), (11, 2, "ACEITES, GRASAS Y MANTECAS")]


def test_union_keeps_duplicates(spark):
    a = spark.createDataFrame([("2013-01-01", 102, 1, "1")], "date string, store_id int, customer_id long, products string")
    b = a.withColumn("store_id", F.lit(103))
    assert store_files.union_lines(a, a, b).count() == 3


def test_a_store_file_read_by_many_tasks_keeps_its_line_numbers(spark, tmp_path):
    (tmp_path / "day").mkdir()
    ends = ["\r\n", "\n", "\n\n"]
    texts = {f"{store}_Tran.csv": "".join(f"2013-01-0{1 + i % 9}|{store}|{i % 7}|{'5 ' * (i % 11)}{ends[i % 3]}" for i in range(n))
             for store, n in ((102, 900), (103, 1), (107, 0), (110, 350))}
    for name, text in texts.items():
        (tmp_path / "day" / name).write_bytes(text.encode())
    want = {(name, i): line.rstrip("\r") for name, text in texts.items() for i, line in enumerate(text.split("\n")) if line}
    size = "spark.sql.files.maxPartitionBytes"
    usual, ids = spark.conf.get(size), []
    try:
        for n_bytes in ("1000", usual):
            spark.conf.set(size, n_bytes)
            lines = store_files.read_store_csv(spark, str(tmp_path / "day"), relative_to=str(tmp_path / "day"))
            rows = lines.collect()
            assert len(rows) == len(want)
            assert {(r.source_file.split("/")[-1], r[store_files.LINE_INDEX]):
                    f"{r.date}|{r.store_id}|{r.customer_id}|{r.products or ''}" for r in rows} == want
            ids.append({r.transaction_id for r in store_files.typed_lines(lines).select("transaction_id").collect()})
    finally:
        spark.conf.set(size, usual)
    assert ids[0] == ids[1] and len(ids[0]) == len(want)
