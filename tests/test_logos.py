"""Logo selection: parsing, scoring, choice, verification, merge and status."""
from navlens.plans import pipelines

CANDIDATE_SCHEMA = ("domain string, ordinal bigint, kind string, url string, alt string, "
                    "title string, img_id string, classes string")
PAGE_SCHEMA = "domain string, final_url string, html string"


# Made-up fund houses, one for each way to end; "Done" also has an older entry in the history.
HOUSES = [("Done", "done.example", "https://done.example/new.png", " success"), ("Nowhere", " ", None, None),
          ("Silent", "silent.example", None, ""), ("Plain", "plain.example/", None, None),
          ("Fine", "fine.example", None, "LOGO NOT FOUND"), ("Broken", "broken.example", None, None)]
PAGES = [("https://done.example", "https://done.example", '<img src="other-logo.svg">'), ("https://silent.example", "https://silent.example", None),
         ("https://plain.example", "https://plain.example", "<p>text</p>"), ("https://fine.example", "https://fine.example", '<img src="logo.svg">'),
         ("https://broken.example", "https://broken.example", '<img src="logo.png">')]
RESPONSES = [("https://fine.example/logo.svg", "image/svg+xml", 200), ("https://broken.example/logo.png", "text/html", 404)]


def write_tables(spark, folder, history):
    text = "amc string, domain string, logo_url string, status string"
    tables = {"fund_houses": (HOUSES, text), "logo_history": (history, "seq bigint, " + text), "fetched_pages": (PAGES, PAGE_SCHEMA),
              "image_responses": (RESPONSES, "url string, content_type string, http_status int")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_job_keeps_exact_text_and_finished_houses(spark, tmp_path):
    write_tables(spark, tmp_path / "first", [])
    first = pipelines.logo_job(spark, str(tmp_path / "first"), str(tmp_path / "run1")).tables["amc_logo_mapping"]
    got = {r.amc: (r.logo_url, r.status) for r in first.collect()}
    assert got["Done"] == ("https://done.example/new.png", " success")
    assert got["Nowhere"] == ("", "NO DOMAIN") and got["Silent"] == ("", "WEBSITE ERROR") and got["Plain"] == ("", "LOGO NOT FOUND")
    assert got["Fine"] == ("https://fine.example/logo.svg", "SUCCESS")
    # A restart must not let an older result undo a finished house.
    write_tables(spark, tmp_path / "second", [(1, "Fine", "fine.example", "https://fine.example/old.png", "UNVERIFIED")])
    again = pipelines.logo_job(spark, str(tmp_path / "second"), str(tmp_path / "run2"), resume_from=str(tmp_path / "run1" / "amc_logo_mapping"))
    assert {r.amc: (r.logo_url, r.status) for r in again.tables["amc_logo_mapping"].collect()} == got
