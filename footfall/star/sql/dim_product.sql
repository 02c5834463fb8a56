-- uses: product_rows
SELECT product_id, entry.v2ProductName AS product_name,
       entry.v2ProductCategory AS product_category, entry.productVariant AS product_variant,
       entry.productBrand AS product_brand
FROM product_rows
GROUP BY ALL
