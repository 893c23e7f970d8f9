"""Addresses, credentials, dialects and format options shared by sources and targets."""

FILE_SYSTEM = "fileSystem"
POSTGRESQL = "postgresql"
CLOUD_POSTGRESQL = "AwsPostgreSQL"
MYSQL = "mysql"
MONGODB = "mongodb"

# Supported connectionType values, matched case-insensitively.
SOURCE_CONNECTION_TYPES = (FILE_SYSTEM, POSTGRESQL, MYSQL, MONGODB)
TARGET_CONNECTION_TYPES = (FILE_SYSTEM, POSTGRESQL, CLOUD_POSTGRESQL, MYSQL, MONGODB)

SOURCE_FILE_TYPES = ("csv", "parquet", "json")
