-- Every row whose gender is not exactly 'XNA'; missing genders stay.
SELECT SK_ID_CURR, TARGET, CODE_GENDER FROM applications WHERE CODE_GENDER IS DISTINCT FROM 'XNA'
