-- uses: landed_documents
SELECT
    response_id,
    doc_index,
    (document ->> 'id')::bigint AS id,
    document ->> 'firstName' AS first_name,
    document ->> 'lastName' AS last_name,
    document ->> 'email' AS email,
    document ->> 'phone' AS phone,
    document ->> 'birthDate' AS birth_date,
    (document ->> 'age')::int AS age,
    document ->> 'gender' AS gender,
    document ->> 'university' AS university,
    CASE WHEN json_type(document, '$.address') = 'OBJECT' THEN {
        address: document ->> '$.address.address',
        city: document ->> '$.address.city',
        state: document ->> '$.address.state',
        country: document ->> '$.address.country',
        postal_code: document ->> '$.address.postalCode'
    } END AS address,
    CASE WHEN json_type(document, '$.company') = 'OBJECT' THEN {
        name: document ->> '$.company.name',
        title: document ->> '$.company.title',
        department: document ->> '$.company.department'
    } END AS company,
    CASE WHEN json_type(document, '$.bank') = 'OBJECT' THEN {
        card_type: document ->> '$.bank.cardType',
        card_number: document ->> '$.bank.cardNumber',
        iban: document ->> '$.bank.iban'
    } END AS bank
FROM landed_documents
WHERE endpoint = 'users'
