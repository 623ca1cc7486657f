-- Attribute id and value table of the four sheet codes for products (entity type 4).
SELECT attribute_code, attribute_id, backend_type
FROM eav_attribute
WHERE entity_type_id = 4 AND attribute_code IN ('name', 'description', 'price', 'special_price')
