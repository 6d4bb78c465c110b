SELECT * FROM {{paired_cells}} WHERE qa_value IS DISTINCT FROM dev_value
