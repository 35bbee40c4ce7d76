"""Day files of several column layouts are read together, in one scan."""

from tourcast.sources import snapshots


def test_each_file_is_stacked_by_its_own_first_row(spark, tmp_path):
    # Made-up listing rows for the test.
    files = {
        "2024-07-01-Rome-GYG.csv": '"Tytul","Cena","SiteUse","ingest_seq"\n"a ""b""\nc","1","Other",1\n"d","",,2\n',
        "2024-07-01-Paris-Viator.csv": 'Cena,Tytul Url,Tytul\n3,u,e\n',
        "2024-07-02-Rome-GYG.csv": '\ufeffTytul,Pozycja\nTytul,Pozycja\nf,9\n',
        "2024-07-03-Rome-GYG.csv": "Tytul,Pozycja\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    out = snapshots.read_snapshots(spark, str(tmp_path))
    got = {tuple(r) for r in out.select("title", "url", "list_price", "position", "site", "city", "source_file", "ingest_seq").collect()}
    rome, paris, later = list(files)[:3]
    assert got == {
        ('a "b"\nc', None, "1", None, "Other", "Rome", rome, 1), ("d", None, None, None, "GYG", "Rome", rome, 2),
        ("e", "u", "3", None, "Viator", "Paris", paris, None),
        ("Tytul", None, None, "Pozycja", "GYG", "Rome", later, None), ("f", None, None, "9", "GYG", "Rome", later, None)}
    assert snapshots.read_snapshots(spark, str(tmp_path), day="2024-07-02").count() == 2
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan
