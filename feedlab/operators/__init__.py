"""DataFrame -> DataFrame operators: cleansing, columns, filters, joins, aggregates, ranking,
set operations, layout, SQL over views, UDFs and sketches."""
