SELECT source_order, isbn, book_key FROM {{catalog_records}} WHERE NOT is_update
