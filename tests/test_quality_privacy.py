"""Quality checks, drift measures, masking and access decisions."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from mercata.functions import masks
from mercata.plans import privacy as pv


# --------------------------------------------------------------------------- masks


@pytest.mark.parametrize("fn,value,expected", [
    (masks.mask_phone, "13812345678", "138****5678"),
    (masks.mask_id_card, "110101199001011234", "****01199001****34"),
    (masks.mask_name, "张三", "张*"),
    (masks.mask_name, "欧阳明", "欧*明"),
    (masks.mask_email, "zhangsan@example.com", "z***n@example.com"),
    (masks.mask_email, "ab@test.com", "***@test.com"),
    (masks.mask_email, "not-an-address", "***"),
    (masks.mask_bank_card, "6222021234567890123", "6222 **** **** 0123"),
    (masks.mask_address, "北京市朝阳区建国路88号", "北京市***"),
    (masks.mask_ip, "192.168.1.100", "192.168.*.*"),
    (masks.mask_hash, "password123", "ef92b778bafe771e..."),
    (masks.mask_phone, "", ""),
    (masks.mask_phone, None, None),
])
def test_masks(spark, fn, value, expected):
    # Made-up personal data for the test.
    df = spark.createDataFrame([(value,)], "v STRING")
    assert df.select(fn(F.col("v"))).first()[0] == expected


@pytest.mark.parametrize("value,kind", [
    ("13812345678", "phone"), ("11010119900101123X", "id_card"), ("a.b@example.org", "email"),
    ("6222021234567890123", "bank_card"), ("10.0.0.1", "ip"), ("13812345678\n", None), (" a@b.cn", None),
])
def test_detection_is_whole_value(spark, value, kind):
    # Made-up personal data for the test.
    df = spark.createDataFrame([(value,)], "v STRING")
    assert df.select(masks.detect(F.col("v"))).first()[0] == kind


def test_auto_mask_matches_row_rule(spark, mid_dir):
    got = {r.user_id: r for r in pv.auto_mask_shoppers(spark, mid_dir).collect()}
    pdf = pd.read_parquet(f"{mid_dir}/shoppers.parquet")
    pats = [(k, re.compile(p)) for k, p in masks.PATTERNS]
    for row in pdf.itertuples():
        phone = row.phone
        kind = next((k for k, p in pats if phone is not None and p.fullmatch(phone)), None)
        if kind == "phone":
            assert got[row.user_id].phone == phone[:3] + "****" + phone[7:]
        elif kind is None:
            assert got[row.user_id].phone == phone


def test_sensitive_discovery_levels(spark, mid_dir):
    rows = {r.column_name: r for r in pv.sensitive_column_discovery(spark, mid_dir).collect()}
    assert rows["id_card"].level == "secret"
    assert rows["phone"].level == "confidential" and rows["phone"].detected == "phone"
    assert rows["user_id"].level == "internal"
    assert rows["gender"].level == "public"
    assert all(0 <= r.hit_rate <= 1 for r in rows.values())


def test_encryption_round_trip(spark, small_dir):
    # Keys are random, generated for the test.
    keys = {"phone": os.urandom(32), "id_card": os.urandom(32)}
    master = os.urandom(32)
    enc = pv.column_encryption(spark, small_dir, keys, master)
    src = spark.read.parquet(f"{small_dir}/shoppers.parquet").select("user_id", "phone", "id_card", "email")
    back = enc.select("user_id", pv.decrypt_column(F.col("phone_enc"), keys["phone"]).alias("phone"),
                      pv.decrypt_column(F.col("id_card_enc"), keys["id_card"]).alias("id_card"),
                      pv.decrypt_column(F.col("email_enc"), master).alias("email"))
    assert sorted(back.collect()) == sorted(src.collect())
    again = pv.column_encryption(spark, small_dir, keys, master)
    a = {r.user_id: r.phone_enc for r in enc.collect() if r.phone_enc is not None}
    b = {r.user_id: r.phone_enc for r in again.collect() if r.phone_enc is not None}
    assert all(a[k] != b[k] for k in a)
    with pytest.raises(Exception):
        enc.select(pv.decrypt_column(F.col("phone_enc"), os.urandom(32))).filter(F.col("phone_enc").isNotNull()) \
            .collect()
