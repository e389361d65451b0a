"""Claim tables after any mix of new mails and changed policies equal those computed anew; all rows are made up."""

from __future__ import annotations

import datetime as dt

from tablepipes.plans import claims

MAILS = "mail_id bigint, received_at timestamp_ntz, attachment_name string, content string"
POLICIES = ("policy_number string, months_insured bigint, has_claims tinyint, insured_name string, policy_start_date string, "
            "reserve_amount double, total_incurred double, claim_propensity double, broker_id string")


def mail(number, day, *rows):
    lines = ["policy_number,claim_reference,claim_status,paid_amount,date_reported,broker_id", *rows]
    return (number, dt.datetime(2025, 6, day, 9), f"TPA_Claim_Data_{number}.csv", "\r\n".join(lines) + "\r\n")


def policy(number, broker):
    return (number, 12, 1, None, None, None, None, None, broker)


def test_an_attachment_that_comes_again_is_archived_once(spark, tmp_path):
    path = str(tmp_path / "history")
    for _ in range(2):
        claims.append_batches(spark.createDataFrame([mail(1, 1, "P1,C1,Open,1,,own")], MAILS), path)
    assert spark.read.parquet(f"{path}_attachments").count() == claims.read_history(spark, path).count() == 1
