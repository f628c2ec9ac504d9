"""Field names and rule constants shared by the jobs."""

# Listing-service fields of a listing extract, in extract order.
LISTING_FIELDS = [
    "OriginalListPrice", "ListingKey", "CloseDate", "ClosePrice", "Latitude",
    "Longitude", "UnparsedAddress", "PropertyType", "LivingArea", "ListPrice",
    "DaysOnMarket", "ListOfficeName", "BuyerOfficeName", "ListAgentFullName",
    "BuyerAgentMlsId", "AssociationFeeFrequency", "ListingKeyNumeric",
    "MLSAreaMajor", "TaxAnnualAmount", "CountyOrParish", "MlsStatus",
    "PropertySubType", "LotSizeAcres", "SubdivisionName", "YearBuilt",
    "ListingId", "BathroomsTotalInteger", "City", "BedroomsTotal",
    "ContractStatusChangeDate", "ElementarySchoolDistrict",
    "PurchaseContractDate", "ListingContractDate", "StateOrProvince",
    "FireplaceYN", "Stories", "Levels", "NewConstructionYN", "GarageSpaces",
    "HighSchoolDistrict", "PostalCode", "AssociationFee", "LotSizeSquareFeet",
]

# A sold extract carries three fields before the listing fields and one after.
SOLD_FIELDS = (["Flooring", "ViewYN", "PoolPrivateYN"] + LISTING_FIELDS
               + ["OriginatingSystemName"])

DATASET_FIELDS = {"listing": LISTING_FIELDS, "sold": SOLD_FIELDS}

# Fields that a listing header names twice, in the order of their second slots.
REPEATED_FIELDS = ["PropertyType", "ListPrice", "DaysOnMarket", "CloseDate", "LivingArea",
                   "BuyerOfficeName", "Longitude", "UnparsedAddress", "Latitude"]

# Raw extract table per dataset.
EXTRACT_TABLES = {"listing": "listing_extract", "sold": "sold_extract"}

# Text that counts as a missing value once surrounding white space is trimmed.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "None"]

# Inclusive month range the combine jobs expect, as YYYYMM.
START_MONTH = "202401"
END_MONTH = "202605"

# Date fields typed by the cleaning stage.
DATE_FIELDS = ["CloseDate", "PurchaseContractDate", "ListingContractDate",
               "ContractStatusChangeDate"]

# Measures profiled, fenced and compared.
KEY_MEASURES = ["ClosePrice", "LivingArea", "DaysOnMarket"]

# Share of missing values above which a column is reported, in percent.
MISSING_THRESHOLD_PCT = 90.0

# Interquartile fence multiplier.
IQR_MULTIPLIER = 1.5

# Suffix the extract tables give a field's second slot in a header.
REPEAT_SUFFIX = "_1"

# The eleven data-quality flags of the cleaning stage, in the order added.
CLEANING_FLAGS = [
    "invalid_close_price_flag", "invalid_living_area_flag", "invalid_dom_flag",
    "invalid_bedrooms_flag", "invalid_bathrooms_flag",
    "listing_after_close_flag", "purchase_after_close_flag",
    "negative_timeline_flag", "missing_coords_flag", "zero_coords_flag",
    "positive_longitude_flag",
]

# Web Mercator sphere radius in metres (EPSG:3857).
MERCATOR_RADIUS = 6378137.0
