WITH {{main}},
{{thesaurus}}
FROM thesaurus
