"""Tests for the stage and lake schemas."""

from collections import Counter

import pytest

from hourlake.fields import (
    FIELD_NAMES,
    FIELDS,
    HOUR_KEYS,
    LAKE_TYPES,
    FieldKind,
    get_fields_by_kind,
    lake_schema,
    stage_schema,
)
from hourlake.functions.casts import cast_to_lake_type
from hourlake.operators.transform import (
    MissingFieldsError,
    add_missing_fields,
    unpivot_text_fields,
    to_lake_schema,
    to_stage_schema,
)
from hourlake.sources.tables import read_table
from tests.compare import assert_same_rows

# Column names and types that downstream consumers of the lake depend on, in order.
LAKE_COLUMNS = """
    Time:string TimeUsec2:bigint KeyPart:string ctmap:map<string,array<string>>
    IsFilledRequest:string requestedadunitsizes:array<string> MobileDevice:string OSVersion:string
    MobileCapability:string MobileCarrier:string ServingRestriction:string
    PublisherProvidedID:string IsCompanion:string VideoPosition:int PodPosition:int
    DeviceCategory:string IsInterstitial:string UserId:string RefererURL:string
    RequestLanguage:string AdUnitId:bigint TopAdUnitId:bigint TopAdUnitName:string AdUnitName:string
    Country:string Region:string Browser:string OS:string Metro:string PostalCode:string
    BandWidth:string GfpContentId:int AdvertiserId:bigint CreativeSize:string CreativeId:bigint
    LineItemId:bigint LineItemname:string OrderId:bigint ordername:string
    CreativeSizeDelivered:string CreativeVersion:int Product:string TargetedCustomCriteria:string
    DealId:bigint DealType:string EstimatedBackfillRevenue:string ImpressionId:string
    YieldGroupCompanyId:bigint YieldGroupNames:string Advertiser:string Buyer:string
    AdxAccountId:int VideoFallbackPosition:int measurable:int viewable:int codeserves:int
    revenue:double impressions:int pvk:string sess:string siteid:string bucket:string
    amp:array<string> abgroup:array<string> lazy:array<string> deployment:array<string>
    refresh:array<string> plugin:array<string> flag:array<string> hbho:array<string>
    vpwxvph:array<string> vbho:array<string> fpv:array<string> vprenum:array<string>
    nref:array<string> doc_ref:array<string> site_code:array<string> branch:array<string>
    utm_campaign:array<string> utm_medium:array<string> utm_source:array<string>
    at_custom_1:array<string> hb_pb:array<string> hb_bidder:array<string> CHILDNETWORKCODE:string
    SELLERRESERVEPRICE:string AUDIENCESEGMENTIDS:array<string> USERIDENTIFIERSTATUS:string
    PPIDPRESENCE:string VASTERROR:string VASTERRORNAMES:array<string> yieldcompanynames:string
    nativeformat:string nativestyle:string click:int verticals:array<string> flag_slot:array<string>
    BACKFILLKEYPART:string PROTECTEDAUDIENCEAPIDELIVERY:string hb_dsp:array<string>
    hb_crid:array<string>
"""


@pytest.fixture
def raw(spark, awkward_dir):
    return read_table(spark, awkward_dir, "ad_log")


def test_schema_has_101_fields_with_distinct_names():
    kind_counts = Counter(field.kind.value for field in FIELDS)
    assert kind_counts == {
        "text": 50,
        "bigint": 9,
        "int": 11,
        "double": 1,
        "list": 29,
        "map": 1,
    }
    assert len(set(FIELD_NAMES)) == 101


def test_field_order_matches_raw_log(spark, sample_dir):
    assert read_table(spark, sample_dir, "ad_log").columns == [
        *HOUR_KEYS,
        "loaded_at",
        *FIELD_NAMES,
    ]


@pytest.mark.parametrize("variant", ["orig", "str"])
def test_typed_rows_match_lake_schema(raw, variant):
    typed_df = to_lake_schema(raw, keep=[], variant=variant)
    assert typed_df.schema.simpleString() == lake_schema(variant).simpleString()


def test_lake_column_names_and_types_are_stable(raw):
    assert (
        list(map(":".join, to_lake_schema(raw, keep=[]).dtypes)) == LAKE_COLUMNS.split()
    )


def test_staged_columns_are_all_strings(raw):
    assert (
        to_stage_schema(raw, keep=[]).schema.simpleString()
        == stage_schema().simpleString()
    )


def test_fields_are_matched_by_name_ignoring_case_and_order(raw):
    uppercase_df = raw.toDF(*map(str.upper, raw.columns))
    reordered_df = to_lake_schema(uppercase_df.select(uppercase_df.columns[::-1]))
    assert reordered_df.columns == to_lake_schema(raw).columns
    assert_same_rows(reordered_df.collect(), to_lake_schema(raw).collect())


def test_conversion_via_intermediate_schemas_matches_direct_conversion(raw):
    expected = to_lake_schema(raw).collect()
    for intermediate_df in (
        to_stage_schema(raw),
        to_lake_schema(raw, variant="str"),
        to_lake_schema(raw),
    ):
        assert_same_rows(to_lake_schema(intermediate_df).collect(), expected)


def test_casts_match_spark_non_ansi_casts_on_sample_data(
    spark, large_sample_dir, request
):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.ansi.enabled"))
    raw_df = read_table(spark, large_sample_dir, "ad_log")
    for kind in set(FieldKind) - {FieldKind.TEXT}:
        target_type = LAKE_TYPES[kind].simpleString()
        is_json = kind in (FieldKind.LIST, FieldKind.MAP)
        spark_cast = (
            f"from_json(raw_text, '{target_type}')"
            if is_json
            else f"CAST(raw_text AS {target_type})"
        )
        lake_cast = cast_to_lake_type("raw_text", LAKE_TYPES[FieldKind.TEXT], kind)
        values_df = unpivot_text_fields(
            raw_df, [field.name for field in get_fields_by_kind(kind)]
        ).distinct()
        assert values_df.selectExpr(
            f"every(string({lake_cast}) <=> string({spark_cast}))"
        ).first()[0], kind


def test_missing_fields_raise_with_field_names_unless_added(raw):
    incomplete_df = raw.drop("click", "hb_dsp")
    with pytest.raises(MissingFieldsError) as exc_info:
        to_lake_schema(incomplete_df)
    assert exc_info.value.names == ["click", "hb_dsp"]
    complete_df = to_lake_schema(add_missing_fields(incomplete_df))
    assert complete_df.select("click", "hb_dsp").distinct().collect() == [(None, None)]


def test_unknown_variant_is_rejected(raw):
    with pytest.raises(ValueError, match="variant"):
        to_lake_schema(raw, variant="json")
