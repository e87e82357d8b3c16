"""The 101 fields of an ad request and the schemas derived from them."""

from enum import Enum
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)


class FieldKind(Enum):
    """The logical type that a field's raw string is parsed into."""

    TEXT = "text"
    BIGINT = "bigint"
    INT = "int"
    DOUBLE = "double"
    LIST = "list"
    MAP = "map"


LAKE_TYPES = {
    FieldKind.TEXT: StringType(),
    FieldKind.BIGINT: LongType(),
    FieldKind.INT: IntegerType(),
    FieldKind.DOUBLE: DoubleType(),
    FieldKind.LIST: ArrayType(StringType()),
    FieldKind.MAP: MapType(StringType(), ArrayType(StringType())),
}


class Field(NamedTuple):
    column: str
    kind: FieldKind

    @property
    def name(self) -> str:
        """The lowercase column name in raw and staged data; ``column`` has the lake's casing."""
        return self.column.lower()


# Lake columns in schema order. Downstream consumers depend on these exact mixed-case names.
FIELDS = (
    Field("Time", FieldKind.TEXT),
    Field("TimeUsec2", FieldKind.BIGINT),
    Field("KeyPart", FieldKind.TEXT),
    Field("ctmap", FieldKind.MAP),
    Field("IsFilledRequest", FieldKind.TEXT),
    Field("requestedadunitsizes", FieldKind.LIST),
    Field("MobileDevice", FieldKind.TEXT),
    Field("OSVersion", FieldKind.TEXT),
    Field("MobileCapability", FieldKind.TEXT),
    Field("MobileCarrier", FieldKind.TEXT),
    Field("ServingRestriction", FieldKind.TEXT),
    Field("PublisherProvidedID", FieldKind.TEXT),
    Field("IsCompanion", FieldKind.TEXT),
    Field("VideoPosition", FieldKind.INT),
    Field("PodPosition", FieldKind.INT),
    Field("DeviceCategory", FieldKind.TEXT),
    Field("IsInterstitial", FieldKind.TEXT),
    Field("UserId", FieldKind.TEXT),
    Field("RefererURL", FieldKind.TEXT),
    Field("RequestLanguage", FieldKind.TEXT),
    Field("AdUnitId", FieldKind.BIGINT),
    Field("TopAdUnitId", FieldKind.BIGINT),
    Field("TopAdUnitName", FieldKind.TEXT),
    Field("AdUnitName", FieldKind.TEXT),
    Field("Country", FieldKind.TEXT),
    Field("Region", FieldKind.TEXT),
    Field("Browser", FieldKind.TEXT),
    Field("OS", FieldKind.TEXT),
    Field("Metro", FieldKind.TEXT),
    Field("PostalCode", FieldKind.TEXT),
    Field("BandWidth", FieldKind.TEXT),
    Field("GfpContentId", FieldKind.INT),
    Field("AdvertiserId", FieldKind.BIGINT),
    Field("CreativeSize", FieldKind.TEXT),
    Field("CreativeId", FieldKind.BIGINT),
    Field("LineItemId", FieldKind.BIGINT),
    Field("LineItemname", FieldKind.TEXT),
    Field("OrderId", FieldKind.BIGINT),
    Field("ordername", FieldKind.TEXT),
    Field("CreativeSizeDelivered", FieldKind.TEXT),
    Field("CreativeVersion", FieldKind.INT),
    Field("Product", FieldKind.TEXT),
    Field("TargetedCustomCriteria", FieldKind.TEXT),
    Field("DealId", FieldKind.BIGINT),
    Field("DealType", FieldKind.TEXT),
    Field("EstimatedBackfillRevenue", FieldKind.TEXT),
    Field("ImpressionId", FieldKind.TEXT),
    Field("YieldGroupCompanyId", FieldKind.BIGINT),
    Field("YieldGroupNames", FieldKind.TEXT),
    Field("Advertiser", FieldKind.TEXT),
    Field("Buyer", FieldKind.TEXT),
    Field("AdxAccountId", FieldKind.INT),
    Field("VideoFallbackPosition", FieldKind.INT),
    Field("measurable", FieldKind.INT),
    Field("viewable", FieldKind.INT),
    Field("codeserves", FieldKind.INT),
    Field("revenue", FieldKind.DOUBLE),
    Field("impressions", FieldKind.INT),
    Field("pvk", FieldKind.TEXT),
    Field("sess", FieldKind.TEXT),
    Field("siteid", FieldKind.TEXT),
    Field("bucket", FieldKind.TEXT),
    Field("amp", FieldKind.LIST),
    Field("abgroup", FieldKind.LIST),
    Field("lazy", FieldKind.LIST),
    Field("deployment", FieldKind.LIST),
    Field("refresh", FieldKind.LIST),
    Field("plugin", FieldKind.LIST),
    Field("flag", FieldKind.LIST),
    Field("hbho", FieldKind.LIST),
    Field("vpwxvph", FieldKind.LIST),
    Field("vbho", FieldKind.LIST),
    Field("fpv", FieldKind.LIST),
    Field("vprenum", FieldKind.LIST),
    Field("nref", FieldKind.LIST),
    Field("doc_ref", FieldKind.LIST),
    Field("site_code", FieldKind.LIST),
    Field("branch", FieldKind.LIST),
    Field("utm_campaign", FieldKind.LIST),
    Field("utm_medium", FieldKind.LIST),
    Field("utm_source", FieldKind.LIST),
    Field("at_custom_1", FieldKind.LIST),
    Field("hb_pb", FieldKind.LIST),
    Field("hb_bidder", FieldKind.LIST),
    Field("CHILDNETWORKCODE", FieldKind.TEXT),
    Field("SELLERRESERVEPRICE", FieldKind.TEXT),
    Field("AUDIENCESEGMENTIDS", FieldKind.LIST),
    Field("USERIDENTIFIERSTATUS", FieldKind.TEXT),
    Field("PPIDPRESENCE", FieldKind.TEXT),
    Field("VASTERROR", FieldKind.TEXT),
    Field("VASTERRORNAMES", FieldKind.LIST),
    Field("yieldcompanynames", FieldKind.TEXT),
    Field("nativeformat", FieldKind.TEXT),
    Field("nativestyle", FieldKind.TEXT),
    Field("click", FieldKind.INT),
    Field("verticals", FieldKind.LIST),
    Field("flag_slot", FieldKind.LIST),
    Field("BACKFILLKEYPART", FieldKind.TEXT),
    Field("PROTECTEDAUDIENCEAPIDELIVERY", FieldKind.TEXT),
    Field("hb_dsp", FieldKind.LIST),
    Field("hb_crid", FieldKind.LIST),
)

FIELD_NAMES = tuple(field.name for field in FIELDS)
FIELD_KINDS = {field.name: field.kind for field in FIELDS}
PARSED_FIELDS = tuple(field for field in FIELDS if field.kind is not FieldKind.TEXT)

# Key columns for an hour and for a slice (one hour of data staged by one run).
HOUR_KEYS = ["data_date", "data_hour"]
SLICE_KEYS = [*HOUR_KEYS, "job_run_id"]


def get_fields_by_kind(*kinds: FieldKind) -> list[Field]:
    return [field for field in FIELDS if field.kind in kinds]


def get_variant_fields(variant: str) -> tuple[Field, ...]:
    """Return a variant's fields: 'orig' parses the targeting map, 'str' keeps it as a string."""
    if variant == "orig":
        return FIELDS
    if variant == "str":
        return tuple(
            Field(f.column, FieldKind.TEXT) if f.kind is FieldKind.MAP else f
            for f in FIELDS
        )
    raise ValueError(f"unknown map variant {variant!r}: expected 'orig' or 'str'")


def lake_schema(variant: str = "orig") -> StructType:
    return StructType(
        [
            StructField(field.column, LAKE_TYPES[field.kind])
            for field in get_variant_fields(variant)
        ]
    )


def stage_schema() -> StructType:
    return StructType([StructField(name, StringType()) for name in FIELD_NAMES])
