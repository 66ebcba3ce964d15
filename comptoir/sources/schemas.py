"""Declared schemas of the raw files the jobs read."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Order headers, matched to the file's columns by position.
ORDER_SCHEMA = StructType(
    [
        StructField("orderid", LongType()),
        StructField("customerid", LongType()),
        StructField("campaignid", IntegerType()),
        StructField("orderdate", TimestampType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("zipcode", StringType()),
        StructField("paymenttype", StringType()),
        StructField("totalprice", DoubleType()),
        StructField("numorderlines", IntegerType()),
        StructField("numunits", IntegerType()),
    ]
)

# French street addresses; the postal code is an integer, coordinates stay text.
ADDRESS_SCHEMA = StructType(
    [
        StructField("id_bano", StringType()),
        StructField("numero_voie", StringType()),
        StructField("nom_voie", StringType()),
        StructField("code_postal", IntegerType()),
        StructField("nom_commune", StringType()),
        StructField("code_source_bano", StringType()),
        StructField("latitude", StringType()),
        StructField("longitude", StringType()),
    ]
)

# Daily invoice CSVs: every column as text; the first header cell is blank and reads as _c0.
INVOICE_FILE_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in (
            "_c0",
            "InvoiceNo",
            "StockCode",
            "Description",
            "Quantity",
            "InvoiceDate",
            "UnitPrice",
            "CustomerID",
            "Country",
        )
    ]
)

# Stored tables, as DDL: declaring them spares a schema-inference job on every read.
TABLE_SCHEMAS = {
    "invoice_lines": "_c0 string, InvoiceNo string, StockCode string, Description string, Quantity string, "
    "InvoiceDate string, UnitPrice string, CustomerID string, Country string, file_name string",
    "shop_orders": "orderid bigint, customerid bigint, campaignid int, orderdate timestamp, city string, "
    "state string, zipcode string, paymenttype string, totalprice double, numorderlines int, numunits int",
    "order_lines": "orderlineid string, orderid string, productid string, shipdate string, unitprice string, "
    "numunits string, totalprice string",
    "product_catalog": "PRODUCTID string, PRODUCTNAME string, PRODUCTGROUPCODE string, PRODUCTGROUPNAME string, "
    "INSTOCKFLAG string, FULLPRICE string",
    "addresses": "id_bano string, numero_voie string, nom_voie string, code_postal int, nom_commune string, "
    "code_source_bano string, latitude string, longitude string",
    "phone_contacts": "contact_id bigint, customerid bigint, phones_numbers string",
    "text_lines": "line_id bigint, file_name string, value string",
    "word_lists": "list_id bigint, names array<string>, numbers array<int>, range_start int, range_stop int, "
    "range_step int",
}
