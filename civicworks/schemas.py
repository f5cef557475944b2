"""Explicit schemas (DDL text) of the landed JSON: detail contracts and listing rows.

Explicit schemas keep parsing predictable (no inference pass over the data).
"""

from __future__ import annotations

COORDINATES = "STRUCT<latitude: DOUBLE, longitude: DOUBLE, verified: BOOLEAN>"

COMPONENT = (
    "STRUCT<componentId: STRING, description: STRING, infraType: STRING, typeOfWork: STRING, "
    "region: STRING, province: STRING, "
    "coordinates: STRUCT<latitude: DOUBLE, longitude: DOUBLE, source: STRING, locationVerified: BOOLEAN>>"
)

BIDDER = "STRUCT<name: STRING, pcabId: STRING, participation: DOUBLE, isWinner: BOOLEAN>"

PROCUREMENT = (
    "STRUCT<contractName: STRING, abc: STRING, status: STRING, fundingInstrument: STRING, "
    "advertisementDate: STRING, bidSubmissionDeadline: STRING, dateOfAward: STRING, awardAmount: STRING>"
)

LINKS = (
    "STRUCT<advertisement: STRING, contractAgreement: STRING, noticeOfAward: STRING, "
    "noticeToProceed: STRING, programOfWork: STRING, engineeringDesign: STRING>"
)

POINT = (
    "STRUCT<componentId: STRING, description: STRING, latitude: DOUBLE, longitude: DOUBLE, "
    "source: STRING, locationVerified: BOOLEAN>"
)

IMAGE_SUMMARY = "STRUCT<totalImages: BIGINT, latestImageDate: STRING, hasImages: BOOLEAN>"

# The top-level scalar fields of a contract, in document order.
CONTRACT_SCALARS = [
    ("contractId", "STRING"), ("description", "STRING"), ("category", "STRING"), ("status", "STRING"),
    ("budget", "DOUBLE"), ("amountPaid", "DOUBLE"), ("progress", "DOUBLE"),
    ("infraType", "STRING"), ("contractor", "STRING"), ("startDate", "STRING"), ("completionDate", "STRING"),
    ("infraYear", "STRING"), ("contractEffectivityDate", "STRING"), ("expiryDate", "STRING"),
    ("nysReason", "STRING"), ("programName", "STRING"), ("sourceOfFunds", "STRING"),
    ("isVerifiedByAgency", "BOOLEAN"), ("isVerifiedByPublic", "BOOLEAN"), ("isLive", "BOOLEAN"),
    ("livestreamUrl", "STRING"), ("livestreamVideoId", "STRING"), ("livestreamDetectedAt", "STRING"),
    ("winnerNames", "STRING"), ("latitude", "DOUBLE"), ("longitude", "DOUBLE"),
]

# Place struct added by enrichment (optional on input: enriched documents can be read back).
PSGC = (
    "STRUCT<barangay_name: STRING, municipality_name: STRING, province_name: STRING, "
    "region_name: STRING, psgc_code: STRING, location_type: STRING>"
)

CONTRACT_DDL = ", ".join(
    [f"{n}: {t}" for n, t in CONTRACT_SCALARS[:7]]
    + [f"location: STRUCT<region: STRING, province: STRING, infraType: STRING, coordinates: {COORDINATES}>"]
    + [f"{n}: {t}" for n, t in CONTRACT_SCALARS[7:24]]
    + [f"components: ARRAY<{COMPONENT}>", f"bidders: ARRAY<{BIDDER}>",
       f"procurement: {PROCUREMENT}", f"links: {LINKS}"]
    + [f"{n}: {t}" for n, t in CONTRACT_SCALARS[24:]]
    + [f"coordinates: ARRAY<{POINT}>", f"imageSummary: {IMAGE_SUMMARY}"]
    + ["project_description_clean: STRING", f"psgc: {PSGC}", "misc_notes: ARRAY<STRING>"]
)

# The part of a contract that profiles read. Parsing only this takes about half the time.
PROFILE_DDL = (
    "contractId: STRING, description: STRING, location: STRUCT<region: STRING, province: STRING>, "
    "infraType: STRING, infraYear: STRING, "
    "components: ARRAY<STRUCT<componentId: STRING, infraType: STRING, typeOfWork: STRING, province: STRING>>"
)

# The part of a contract that place matching, its quality notes and the reports on them read.
PLACED_DDL = (
    "contractId: STRING, description: STRING, "
    "location: STRUCT<region: STRING, province: STRING, coordinates: STRUCT<latitude: DOUBLE>>, "
    "infraType: STRING, infraYear: STRING, latitude: DOUBLE, bidders: ARRAY<STRUCT<name: STRING>>, "
    "components: ARRAY<STRUCT<componentId: STRING, description: STRING, infraType: STRING, typeOfWork: STRING, province: STRING>>, "
    f"psgc: {PSGC}"
)


def envelope_fields(contract: str = CONTRACT_DDL) -> str:
    """Envelope of a detail response around the given contract fields; sampled copies carry only ``data``."""
    return f"status: BIGINT, code: STRING, data: STRUCT<{contract}>"

# The 20 non-location fields of a listing row, then its location.
LISTING_FIELDS = [
    ("contractId", "STRING"), ("description", "STRING"), ("category", "STRING"),
    ("componentCategories", "STRING"), ("status", "STRING"), ("budget", "DOUBLE"),
    ("amountPaid", "DOUBLE"), ("progress", "DOUBLE"), ("contractor", "STRING"), ("startDate", "STRING"),
    ("completionDate", "STRING"), ("infraYear", "STRING"), ("programName", "STRING"),
    ("sourceOfFunds", "STRING"), ("isLive", "BOOLEAN"), ("livestreamUrl", "STRING"),
    ("livestreamVideoId", "STRING"), ("livestreamDetectedAt", "STRING"), ("latitude", "DOUBLE"),
    ("longitude", "DOUBLE"), ("reportCount", "BIGINT"),
]

LISTING_ROW = (
    "STRUCT<" + ", ".join(f"{n}: {t}" for n, t in LISTING_FIELDS)
    + ", location: STRUCT<province: STRING, region: STRING>>"
)

GAZETTEER_DDL = "psgc_id STRING, name STRING, type STRING, parent_psgc_id STRING, ord BIGINT"
