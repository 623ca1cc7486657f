-- Products with a visibility row that is neither NULL nor 1, in any store.
SELECT p.entity_id FROM catalog_product_entity p
WHERE p.entity_id IN (
    SELECT entity_id FROM catalog_product_entity_int WHERE attribute_id = 102 AND value IS NOT NULL AND value <> 1
)
