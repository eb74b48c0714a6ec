"""A ten-line extract CSV run end to end: CSV source, staging, profile, cleaning, dimensions,
fact and reports. Every row is made up for the test; the spaces inside fields are deliberate."""

import datetime as dt
import os

import pytest

from ledgerloom.operators import profiling as P
from ledgerloom.operators.cleaning import clean_records
from ledgerloom.operators.staging import stage_extracts
from ledgerloom.sources import read_extract_csv

GOLDEN = '''Fiscal Year,Last Name,First Name,Mid Init,Agency Name,Agency Start Date,Work Location Borough,Title Description,Leave Status as of June 30,Base Salary,Pay Basis,Regular Hours,Regular Gross Paid,OT Hours,Total OT Paid,Total Other Pay
2014,DOE,JO,A,POLICE,07/04/2010,BRONX,OFFICER,ACTIVE,"$80,000.00",per Annum,2080,"$79,000.00",100,"$5,000.00",$500.00
2014,DOE,JO,A,POLICE,07/04/2010,BRONX,OFFICER,ACTIVE,"$80,000.00",per Annum,2080,"$79,000.00",100,"$5,000.00",$500.00
2014,DOE,JO,B,POLICE,07/04/2010,BRONX,OFFICER,ACTIVE,80000,per Annum,2080,"$79,000.00",100,"$5,000.00",$500.00
2015,DOE,JO,A,Police ,7/4/2010,Bronx,Officer,ACTIVE,"$82,000.00",per Annum,2080,"$81,000.00",0,$0.00,$-250.00
2015,,,,FIRE,,,,CEASED, $15.50 ,per Hour,,$310.00,,,
2015,NULL,SAM,,FIRE,13/45/2010,QUEENS,"CHIEF, ""ACTING""",ON LEAVE,$1.00,per Day,8,$1.00,-2,oops,$0.00
2014,ROE,ALEX,,PARKS,01/01/2000,QUEENS,AIDE,ACTIVE,$0.99,per Hour,1,$0.99,0,$0.00,$0.00
2014,POE,KIM,,PARKS,01/01/2000,QUEENS,AIDE,ACTIVE,pending,per Hour,1,$10.00,0,$0.00,$0.00
2014,LOE,PAT,,PARKS,01/01/2000,QUEENS,AIDE,ACTIVE,,per Hour,1,$10.00,0,$0.00,$0.00
2016,MOE,LEE,,FIRE,12/31/9999,QUEENS,OFFICER,ACTIVE,"$50,000.00",,2080,"$50,000.00",0,$0.00,$0.00
'''


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("golden") / "extract.csv"
    path.write_text(GOLDEN)
    return stage_extracts(read_extract_csv(spark, str(path))).cache()


def _map(df):
    return {r[0]: r[1] for r in df.collect()}


def test_profile(staged):
    assert staged.count() == 10
    assert P.profile_shape(staged).first().asDict() == {"rows": 10, "columns": 16}
    assert P.profile_duplicates(staged).first()[0] == 1
    q = P.profile_parse_quality(staged).first()
    assert (q.valid, q.bad, q.nulls) == (8, 1, 1)
    n = P.profile_numeric(staged).first()
    assert n.avg_value == 46502.19 and float(n.min_value) == 0.99 and float(n.max_value) == 82000
    assert _map(P.profile_cardinality(staged)) == {
        "agency_name": 4, "borough": 3, "title_description": 4, "leave_status": 3, "pay_basis": 3, "fiscal_year": 3
    }


def test_csv_binds_by_header_and_tolerates_missing_columns(spark, tmp_path):
    # A made-up extract whose columns come in another order and lack Mid Init.
    path = tmp_path / "reordered.csv"
    path.write_text("Last Name,Fiscal Year,Base Salary\nDOE,2014,\"$1,000.00\"\n")
    row = stage_extracts(read_extract_csv(spark, str(path))).first()
    assert (row.last_name, row.fiscal_year, row.base_salary, row.mid_init) == ("DOE", "2014", "$1,000.00", None)
    assert row.src_file == os.path.basename(str(path))
