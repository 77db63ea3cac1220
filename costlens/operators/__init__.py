"""Report operators: DataFrame -> DataFrame functions over canonical cost rows."""
